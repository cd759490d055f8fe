"""Session-level helpers: scratch locations and size-checked broadcasts.

Scratch data (CSV round trips, snapshots, stream checkpoints) lives under the shared folder
the session names in spark.checkpoint.dir, so that every executor and a restarted driver
see it. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Estimated in-memory budget of a broadcast side, in bytes.
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temp folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"


# Estimated bytes per value by type name; strings get a typical short-code width.
_TYPE_WIDTH = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 32,
}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Row count times an estimated row width from the schema."""
    width = sum(_TYPE_WIDTH.get(f.dataType.typeName(), 64) for f in df.schema.fields) + 16
    return rows * width


def bounded_broadcast(
    df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, rows: int | None = None
) -> DataFrame:
    """Broadcast df only if its counted size fits the budget; otherwise leave it to a shuffle join.

    The count is one cheap job over the small side; a caller that knows an upper bound on
    its rows (such as the row count of the table it was derived from) passes it instead.
    Beyond the budget the join falls back to a sort-merge join, which AQE can still split
    for skewed keys.
    """
    if rows is None:
        rows = df.count()
    if estimated_bytes(df, rows) <= max_bytes:
        return F.broadcast(df)
    return df
