"""A table stored by day, in which a run replaces single days and all readers switch at once.

Every run writes the days it changes to a folder of its own. A small record then names the
folder in force for each day; readers follow the newest record, so they see either all days of
a run or none, and days that did not change keep their files. What a failed run wrote is
never named.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.snapshot import latest_version, read_version, write_version

RECORD = "part string, day date, folder string"


def in_days(column: str, days: Collection[dt.date | None]) -> Column:
    """Whether a date is one of the given days; None stands for rows without a date."""
    found = F.col(column).isin([x for x in days if x is not None])
    return F.coalesce(found, F.lit(False)) | (F.col(column).isNull() if None in days else F.lit(False))


@dataclass(frozen=True)
class DailyStore:
    """Named parts under one root folder, and their common record. A part is a table split by a
    date column, or, without one, a table to which runs only add."""

    spark: SparkSession
    root: str

    def record(self) -> DataFrame:
        """(part, day, folder) in force: one row for each stored day, at most a few thousand a part."""
        version = latest_version(self.spark, f"{self.root}/record")
        if version is None:
            return self.spark.createDataFrame([], RECORD)
        return read_version(self.spark, f"{self.root}/record", version)

    def read(self, part: str, schema: str, day_col: str | None = None, days: Collection[dt.date | None] | None = None) -> DataFrame:
        """The part as it is in force now, or only its given days; later runs do not change the result."""
        rows = self.record().filter(F.col("part") == part)
        rows = rows if days is None else rows.filter(in_days("day", days))
        by_folder: dict[str, list[dt.date | None]] = {}
        for r in rows.collect():
            by_folder.setdefault(r.folder, []).append(r.day)
        result = self.spark.createDataFrame([], schema)
        for folder, stored_days in sorted(by_folder.items()):
            paths = [f"{folder}/{day_col}={'__HIVE_DEFAULT_PARTITION__' if x is None else x}" if day_col else folder for x in stored_days]
            result = result.unionByName(self.spark.read.schema(schema).option("basePath", folder).parquet(*paths))
        return result

    def write(self, df: DataFrame, part: str, day_col: str | None = None) -> DataFrame:
        """Write df to a new folder, and return the record rows that would put it in force.

        Rows are first gathered by day, as otherwise each task would add a file to every day;
        a day with very many rows is spread over several tasks."""
        folder = f"{self.root}/{part}/{uuid.uuid4().hex}"
        if day_col is None:
            df.write.parquet(folder)
            return self.spark.createDataFrame([(part, None, folder)], RECORD)
        df.hint("rebalance", day_col).write.partitionBy(day_col).parquet(folder)
        days = self.spark.read.schema(df.schema).parquet(folder).select(F.col(day_col).alias("day")).distinct()
        return days.select(F.lit(part).alias("part"), "day", F.lit(folder).alias("folder"))

    def publish(self, record: DataFrame) -> None:
        """Put a whole new record in force."""
        rows = self.spark.createDataFrame(record.collect(), RECORD)
        write_version(rows.coalesce(1), f"{self.root}/record", (latest_version(self.spark, f"{self.root}/record") or 0) + 1)
