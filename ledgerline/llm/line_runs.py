"""Lines repeated across documents, found with levelled sorted runs of line hashes.

The store of seen lines is a set of runs, each a table of line hashes in order with the
number of documents that hold the line and the largest id among them. Documents arrive in
batches of descending ids. A new batch is merged against the runs: lines already known to be
repeated need no further entry, all others are added as the batch's own run. When a level
has RUNS_PER_LEVEL runs they are compacted into one run of the next level. Everything is
DataFrame expressions; no line is ever gathered by document set, only counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

BATCHES, RUNS_PER_LEVEL = 4, 4
LEAST_LENGTH, LEAST_DOCUMENTS = 20, 3
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["line", "length"]


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z and nothing else; pure ASCII texts take the fast way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    """The lines between line feeds; NULL and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keyed(lines: DataFrame, least_length: int) -> DataFrame:
    """Replace the column `line` by its hash, with the length of the stripped line beside it."""
    bare = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).withColumn("length", F.length("line")).filter(F.col("length") >= least_length)
    return bare.withColumn("line", F.xxhash64(ascii_lower(F.col("line"))))


class LineRuns:
    """Levels of sorted runs: (line, length, n_docs, last_doc)."""

    def __init__(self, least_documents: int = LEAST_DOCUMENTS):
        self.least_documents = least_documents
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line, length), whose ids are all below those of earlier batches."""
        found = lines.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("once")).groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        runs = [run for level in self.levels for run in level]
        if runs:
            known = reduce(DataFrame.unionByName, runs).filter(F.col("n_docs") >= self.least_documents)
            found = found.join(known.select(*KEY).distinct(), KEY, "left_anti")
        self._put(found, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        self.levels.extend([] for _ in range(level + 1 - len(self.levels)))
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), "line-run"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self) -> DataFrame:
        """(line, length, last_doc) of the lines that enough documents hold."""
        runs = [run for level in self.levels for run in level]
        merged = self._merged(runs) if len(runs) > 1 else runs[0]
        return merged.filter(F.col("n_docs") >= self.least_documents).select(*KEY, "last_doc")


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, batches: int, least_length: int, least_documents: int) -> DataFrame:
    """Feed the documents to the runs, those with the largest ids first."""
    doc_id = F.col(id_col).cast("long")
    cuts = docs.agg(F.percentile_approx(doc_id, [k / batches for k in range(1, batches)], 1000)).first()[0] or [] if batches > 1 else []
    runs, above = LineRuns(least_documents), F.lit(True)
    for cut in [*sorted(set(cuts), reverse=True), None]:
        part = docs.filter(above & (doc_id > cut if cut is not None else F.lit(True)))
        lines = part.select(doc_id.alias("doc_id"), F.explode(text_lines(F.col(text_col))).alias("line"))
        runs.add(_keyed(lines, least_length))
        above = F.coalesce(doc_id <= cut, F.lit(True)) if cut is not None else above
    return runs.repeated()


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, batches: int = BATCHES, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """The documents with shortened texts, and the columns _n_lines (before) and _n_dropped.

    A line's key is the line without ASCII blanks at its ends, A-Z read as a-z. Keys of at
    least `least_length` characters that `least_documents` documents hold stay only in the
    document with the largest id. Other lines stay as they are. NULL and empty texts are one
    empty line and come back as ''. Rows that repeat an id count as one document. Rows
    without an id count together as one and keep their lines. Keys are compared by a 64-bit hash and their
    length. All other columns pass through, whatever their names;
    older columns named like the two counts are replaced."""
    repeated = repeated_lines(docs, id_col, text_col, batches, least_length, least_documents)
    row = F.xxhash64(text_col)
    places = docs.select(F.col(id_col).cast("long").alias("_id"), row.alias("_row"), F.posexplode(text_lines(F.col(text_col))).alias("_at", "line"))
    gone = (
        _keyed(places, least_length).join(repeated, KEY).filter(F.col("_id") < F.col("last_doc"))
        .groupBy("_id", "_row").agg(F.collect_set("_at").alias("_gone"))
    )
    lines = text_lines(docs[text_col])
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["_gone"])
    kept = F.when(gone["_gone"].isNull(), F.coalesce(docs[text_col], F.lit(""))).otherwise(F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n"))
    own = [docs[x] if x != text_col else kept.alias(x) for x in docs.columns if x not in ("_n_lines", "_n_dropped")]
    # Texts that lose lines are a share of all, so the two sides are merged, never broadcast.
    return docs.join(gone.hint("merge"), (docs[id_col].cast("long") == gone["_id"]) & (F.xxhash64(docs[text_col]) == gone["_row"]), "left").select(
        *own, F.size(lines).cast("long").alias("_n_lines"), F.coalesce(F.size(gone["_gone"]), F.lit(0)).cast("long").alias("_n_dropped")
    )


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and lines dropped per document of the documents table, with a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    )
