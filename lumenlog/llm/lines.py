"""Removing passages of three or more lines that the corpus has shown before.

Every three consecutive lines are hashed.  A window found more than once stays at its
first place, by doc_id and position, and goes everywhere else.  Windows overlap, so the
positions they cover are merged before lines are cut.  A copy that overlaps the first place
of its own window, as in a run of equal lines, takes only the lines after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.spans import merged_spans
from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

WINDOW = 3


def _window_hashes(lines: Column) -> Column:
    """A hash for each place where ``WINDOW`` lines start; null where all are blank."""
    def at(i: Column) -> Column:
        own = [F.btrim(F.get(lines, i + k)) for k in range(WINDOW)]
        return F.when(F.concat(*own) != "", F.xxhash64(*own))
    return F.when(F.size(lines) >= WINDOW,
                  F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW), at))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, spans)``: the runs of lines [start, stop) to cut from a
    document; ``digest`` tells texts under one doc_id apart."""
    lines = docs.select("doc_id", "digest", F.split("text", "\n").alias("lines"))
    windows = materialize(lines.select("doc_id", "digest", F.posexplode(_window_hashes(F.col("lines"))))
                          .where("col IS NOT NULL").withColumnRenamed("col", "window"))
    place = F.struct("doc_id", "digest", "pos")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first < last").select("window", "first")
    beside = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    start = F.when(beside, F.greatest("pos", F.col("first.pos") + WINDOW)).otherwise(F.col("pos"))
    later = windows.join(first, "window").where(place > F.col("first")) \
        .select("doc_id", "digest", start.alias("start"), (F.col("pos") + WINDOW).alias("stop")).distinct()
    return merged_spans(later, "doc_id", "digest")


def _kept_lines(lines: Column, spans: Column) -> Column:
    """The lines between the spans."""
    def before(span: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"])
        return F.slice(lines, start + 1, span["start"] - start)
    last = F.element_at(spans, -1)["stop"]
    return F.concat(F.flatten(F.transform(spans, before)),
                    F.slice(lines, last + 1, F.size(lines) - last))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, and the columns ``n_lines`` and
    ``n_removed_lines`` after its own.

    Only ``doc_id`` and ``text`` are looked at; other columns pass through, except two
    under those new names, which are replaced.  Lines are compared without outer blanks.
    A null text stays null, with no lines; texts of fewer than three lines stay as they
    are.  Rows that repeat both doc_id and text are one document and fare alike.  A
    document of repeated lines only ends with an empty text."""
    docs = docs.drop("n_lines", "n_removed_lines")
    keyed = docs.select("*", F.xxhash64("text").alias("__digest"))
    spans = repeated_spans(docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))) \
        .select(F.col("doc_id").alias("__doc"), F.col("digest").alias("__text"), F.col("spans").alias("__spans"))
    lines = F.split("text", "\n")
    cut = F.when(F.col("__spans").isNull(), F.col("text")) \
        .otherwise(F.array_join(_kept_lines(lines, F.col("__spans")), "\n"))
    gone = F.aggregate("__spans", F.lit(0), lambda n, s: n + s["stop"] - s["start"])
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("__doc"))
                        & (F.col("__digest") == F.col("__text")), "left")
    return joined.select(*[cut.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                         F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                         F.coalesce(gone, F.lit(0)).alias("n_removed_lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier place already has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
