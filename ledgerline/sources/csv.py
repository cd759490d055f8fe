"""CSV in and out, keeping every value verbatim.

Landing never interprets a value: every column is text, padding and case survive, and an
empty field (quoted or not) is NULL. Writing keeps padding (Spark's writer trims it by
default) and doubles quotes inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.text import blank_to_null

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def land_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header, every column as text, '' and empty fields as NULL.

    multi_line keeps quoted line breaks inside one value; it reads each file in one task,
    so exports known to hold no line breaks can pass False to let Spark split large files.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(*[blank_to_null(df[c]).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000, compression: str = "none") -> str:
    """Write df as CSV with a header; padding, quotes, Unicode and long values survive.

    Each partition writes part files of at most rows_per_file rows. A file with quoted line
    breaks is read by one task, so this also bounds the tasks that land the export. With compression, such as "lz4" or
    "gzip", the files take half the space or less and are landed in the same way."""
    (
        df.write.options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", rows_per_file)
        .option("quoteAll", "true")
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
    return path
