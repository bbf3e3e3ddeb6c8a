"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns what the next stage reads; its
result is stored as Parquet in between.  ``run`` applies all stages to the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm import lines, packing, repeats, simhash, toxicity
from lumenlog.session import materialize, scratch_path
from lumenlog.sources.tables import read_table

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
#: Repeated passages of more words than this go, and so do those of ``repeats.LENGTH`` bytes.
PASSAGE_WORDS = 50
#: The fewest bytes of such a passage: words of one letter with single spaces between them.
PASSAGE_BYTES = 2 * PASSAGE_WORDS + 1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject, unchanged."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    score = toxicity.score(spark, F.col("text"), model)
    return docs.where(score < toxicity.REJECT_FROM)


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns but doc_id and text under names that no operator adds."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"own {c}") for c in docs.columns])


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of rows set apart, their character count brought up to date."""
    def column(c: str) -> Column:
        if c in ("doc_id", "text"):
            return F.col(c)
        return F.length("text").cast("long") if c == "n_chars" else F.col(f"`own {c}`")
    return docs.select(*[column(c).alias(c) for c in columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines seen before; those with nothing else go."""
    cut = lines.remove_repeated_lines(_apart(docs))
    left = cut.where((F.col("n_removed_lines") == 0) | (F.btrim("text") != ""))
    return _with_text(left, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, unchanged."""
    groups = materialize(simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE))
    others = groups.where("doc_id <> component_id").select("doc_id", "fingerprint").distinct()
    kept = docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti")
    # An id with several texts may stand for one group and repeat another: its texts go one by one.
    both = others.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select("doc_id").distinct()
    mixed = docs.join(both, "doc_id", "left_semi").withColumn("own fingerprint", simhash.fingerprint(F.col("text"), SHINGLE_WORDS))
    saved = mixed.join(others.select("doc_id", F.col("fingerprint").alias("own fingerprint")), ["doc_id", "own fingerprint"], "left_anti")
    return kept.select(*docs.columns).unionByName(saved.select(*docs.columns)).dropDuplicates(["doc_id", "text"])


def _is_passage(text: Column) -> Callable[[Column], Column]:
    """Whether a byte span of ``text`` is long enough to go; words cut at its ends don't count."""
    raw = F.encode(text, "UTF-8")

    def check(span: Column) -> Column:
        size = (span["stop"] - span["start"]).cast("int")
        # One more byte on either side shows whether the outer words are whole.
        before = F.greatest(span["start"].cast("int"), F.lit(1))
        around = F.decode(F.substring(raw, before, size + F.when(span["start"] > 0, 2).otherwise(1)), "ISO-8859-1")
        inner = F.when(span["start"] > 0, F.regexp_replace(around, r"^[^\x20\x09-\x0D]+", "")).otherwise(around)
        inner = F.when(span["stop"] < F.octet_length(raw), F.regexp_replace(inner, r"[^\x20\x09-\x0D]+$", "")).otherwise(inner)
        words = F.size(F.array_remove(F.split(inner, r"[\x20\x09-\x0D]+"), ""))
        return (size >= repeats.LENGTH) | (words > PASSAGE_WORDS)
    return check


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that occur twice or more; those with nothing else go."""
    found = repeats.remove_repeats(_apart(docs), PASSAGE_BYTES).withColumn("spans", F.filter("spans", _is_passage(F.col("text"))))
    cut = found.where(F.size("spans") > 0).withColumn("text", repeats.text_between(F.col("text"), F.col("spans")))
    return _with_text(found.where(F.size("spans") == 0).unionByName(cut.where(F.btrim("text") != "")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of fixed length, a row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
