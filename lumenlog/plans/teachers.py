"""Course page hits: counts per subject and teacher, and their rankings.

A hit is a URL line ``scheme://host/.../teacher``; the subject is the host's
first label (case kept) and the teacher everything after the last '/', query
string included.  Lines that are not URLs are dropped and can be counted.
Counting is a partial aggregate; the rankings work on the small counted table
(top-k per subject is planned as a per-group limit before its shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenlog.operators.ordering import top_k, top_k_per_group
from lumenlog.session import scratch_path
from lumenlog.sources.files import write_grouped_sorted
from lumenlog.sources.tables import read_lines

# The host ends at the path, query or fragment; a user part before it is skipped.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*)"
JAVAEE_BIGDATA_PYTHON = ["javaee", "bigdata", "python"]


def teacher_hits(lines: DataFrame, line_col: str = "line",
                 report: Observation | str | None = None) -> DataFrame:
    """``(subject, teacher)`` per URL hit; with ``report`` the non-URL lines are
    counted as ``not_url``."""
    line = F.col(line_col)
    host = F.regexp_extract(line, URL_HOST, 1)
    is_url = F.coalesce(line.rlike(URL_HOST) & host.contains("."), F.lit(False))
    src = lines
    if report is not None:
        src = src.observe(report, F.count_if(~is_url).alias("not_url"))
    return src.where(is_url).select(
        F.substring_index(host, ".", 1).alias("subject"),
        F.substring_index(line, "/", -1).alias("teacher"))


def subject_teacher_counts(hits: DataFrame) -> DataFrame:
    return hits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("n"))


def top_teachers_per_subject(counts: DataFrame, k: int = 2,
                             subjects: list[str] | None = None) -> DataFrame:
    """The ``k`` most visited teachers of each subject (ties by teacher), with
    ``rank``; optionally only for ``subjects`` (exact match)."""
    if subjects is not None:
        counts = counts.where(F.col("subject").isin(subjects))
    ranked = top_k_per_group(counts, ["subject"], [F.desc("n"), F.asc("teacher")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_teachers(counts: DataFrame, k: int = 3) -> DataFrame:
    return top_k(counts, [F.desc("n"), F.asc("subject"), F.asc("teacher")], k)


# ---------------------------------------------------------------- entry points

def hit_counts(spark: SparkSession, tables_dir: str,
               report: Observation | str = "teacher_hit_lines") -> DataFrame:
    """Hits per (subject, teacher); the lines that are not URLs are counted as
    ``not_url`` under the observation ``report`` (a name, reported with the
    query's metrics, or an ``Observation`` to read after the action)."""
    return subject_teacher_counts(teacher_hits(read_lines(spark, tables_dir, "teacher_hits"),
                                               report=report))


def top_two_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_teachers_per_subject(hit_counts(spark, tables_dir), 2)


def top_two_for_listed_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_teachers_per_subject(hit_counts(spark, tables_dir), 2, JAVAEE_BIGDATA_PYTHON)


def top_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_teachers(hit_counts(spark, tables_dir), 3)


def teachers_by_subject(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write every subject's teachers, sorted by hits, into one folder per
    subject; returns the written rows read back."""
    out = out_dir or scratch_path(spark, "teachers_by_subject")
    write_grouped_sorted(hit_counts(spark, tables_dir), out, "subject",
                         [F.desc("n"), F.asc("teacher")])
    back = spark.read.schema("teacher string, n bigint, subject string").parquet(out)
    return back.select(F.coalesce("subject", F.lit("")).alias("subject"), "teacher", "n")


# ------------------------------------------------- reference SQL (DuckDB dialect)

SUBJECT_TEACHER_COUNTS_SQL = r"""
SELECT split_part(host, '.', 1) AS subject, regexp_extract(line, '[^/]*$') AS teacher, count(*)::BIGINT AS n
FROM (SELECT line, regexp_extract(line, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)', 1) AS host FROM teacher_hits
      WHERE regexp_matches(line, '^[A-Za-z][A-Za-z0-9+.-]*://'))
WHERE contains(host, '.') GROUP BY 1, 2"""
TOP_TEACHERS_PER_SUBJECT_SQL = f"""SELECT subject, teacher, n, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY n DESC, teacher COLLATE "C") AS rank
  FROM ({SUBJECT_TEACHER_COUNTS_SQL})) WHERE rank <= 2"""
TOP_TEACHERS_FOR_SUBJECTS_SQL = f"""SELECT * FROM ({TOP_TEACHERS_PER_SUBJECT_SQL})
  WHERE subject IN ('javaee', 'bigdata', 'python')"""
TOP_TEACHERS_SQL = f"""SELECT subject, teacher, n FROM ({SUBJECT_TEACHER_COUNTS_SQL})
  ORDER BY n DESC, subject COLLATE "C", teacher COLLATE "C" LIMIT 3"""
