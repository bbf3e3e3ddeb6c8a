"""Word counts over the lines of a text corpus, their orderings and a text sink.

Lines and words are exploded inside one stage and counted with a partial
aggregate, so a very common word costs one combined row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.text import line_words, text_lines
from lumenlog.operators.ordering import with_positions
from lumenlog.session import scratch_path
from lumenlog.sources.files import write_text
from lumenlog.sources.tables import read_table


def document_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One ``line`` row per line of every text."""
    return docs.select(F.explode(text_lines(F.col(text_col))).alias("line"))


def words_of(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    return lines.select(F.explode(line_words(F.col(line_col), sep)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """``(word, n)``: occurrences of each word between ``sep`` (a space or, say, a
    comma), case-sensitive and verbatim."""
    return words_of(lines, line_col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def ranked_words(counts: DataFrame, by: str = "count") -> DataFrame:
    """Word counts with 1-based ``pos``: by count (most frequent first, ties by
    word), by rising count (rarest first, ties by word) or by word descending."""
    if by == "count":
        order = [F.desc("n"), F.asc("word")]
    elif by == "rising count":
        order = [F.asc("n"), F.asc("word")]
    elif by == "word":
        order = [F.desc("word")]
    else:
        raise ValueError(f"unknown ordering {by!r}")
    return with_positions(counts, order)


def count_lines(counts: DataFrame) -> DataFrame:
    """``(count,word)`` text lines."""
    return counts.select(F.format_string("(%d,%s)", F.col("n"), F.col("word")).alias("line"))


# ---------------------------------------------------------------- entry points

def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_lines(read_table(spark, tables_dir, "documents", ["text"]))


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(corpus_lines(spark, tables_dir))


def ranked_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_words(counts(spark, tables_dir), "count")


def ranked_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_words(counts(spark, tables_dir), "word")


def counts_as_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``(count,word)`` lines as text files and return them read back."""
    out = out_dir or scratch_path(spark, "word_counts_text")
    write_text(count_lines(counts(spark, tables_dir)), out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


# ------------------------------------------------- reference SQL (DuckDB dialect)

WORD_COUNT_SQL = r"""
WITH pieces AS (
  SELECT string_split(text, chr(10)) AS p, text FROM documents WHERE text IS NOT NULL
), lines AS (
  SELECT unnest(CASE WHEN ends_with(text, chr(10)) THEN p[1:len(p) - 1] ELSE p END) AS line FROM pieces
), words AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM lines
)
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"""
RANKED_WORDS_SQL = f"""SELECT word, n, row_number() OVER (ORDER BY n DESC, word COLLATE "C") AS pos
FROM ({WORD_COUNT_SQL})"""
RANKED_WORDS_BY_WORD_SQL = f"""SELECT word, n, row_number() OVER (ORDER BY word COLLATE "C" DESC) AS pos
FROM ({WORD_COUNT_SQL})"""
WORD_COUNTS_TEXT_SQL = f"SELECT '(' || n || ',' || word || ')' AS line FROM ({WORD_COUNT_SQL})"
