"""Ratings analytics: mean rating per movie, top movies, and a cohort's most
rated movies and most active raters.

Ratings are ``(user_id, movie_id, rating)``; users carry ``gender`` and
``age_code``; movies ``(movie_id, title)``.  The cohort is a predicate over
users applied as a semi join, so rating rows are never widened with user
columns.  Every count or mean is a partial aggregate; the top-k steps run on the
aggregated table as take-ordered plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlog.operators.ordering import top_k


def young_men_or_women() -> Column:
    """The default cohort: men with age code '18', or women."""
    return ((F.col("gender") == "M") & (F.col("age_code") == "18")) | (F.col("gender") == "F")


def movie_avg_rating(ratings: DataFrame) -> DataFrame:
    """Mean rating per movie, with no minimum number of votes."""
    return ratings.groupBy("movie_id").agg(
        (F.sum("rating").cast("double") / F.count(F.lit(1))).alias("avg_rating"))


def top_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest mean; ties by movie_id.  Means are
    compared as exact fractions (sum * other count), not as rounded doubles."""
    sums = ratings.groupBy("movie_id").agg(F.sum("rating").cast("bigint").alias("_s"),
                                           F.count(F.lit(1)).alias("_c"))
    # Long division: the whole part, then twice 18 digits of the rest.  Two means of up to
    # 10^18 ratings each that agree in all of these are equal.
    digits = sums.selectExpr("*", "_s div _c AS _whole", "CAST(_s % _c AS DECIMAL(19,0)) AS _rest")
    for part in ("_high", "_low"):
        scaled = "_rest * CAST(1000000000000000000 AS DECIMAL(19,0))"
        digits = digits.selectExpr("* EXCEPT (_rest)", f"{scaled} div _c AS {part}",
                                   f"CAST(({scaled}) % _c AS DECIMAL(19,0)) AS _rest")
    top = top_k(digits, [F.desc("_whole"), F.desc("_high"), F.desc("_low"), F.asc("movie_id")], k)
    return top.select("movie_id", (F.col("_s").cast("double") / F.col("_c")).alias("avg_rating"))


def cohort_ratings(ratings: DataFrame, users: DataFrame,
                   cohort: Column | None = None) -> DataFrame:
    """Ratings by members of the cohort (a semi join; unknown users dropped)."""
    members = users.where(cohort if cohort is not None else young_men_or_women()) \
        .select("user_id")
    return ratings.join(members, "user_id", "left_semi")


def cohort_top_movies(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                      cohort: Column | None = None, k: int = 10) -> DataFrame:
    """The ``k`` movies the cohort rated most often, with titles; movies without
    a title row are left out; ties by movie_id."""
    n = cohort_ratings(ratings, users, cohort).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"))
    titled = n.join(movies.select("movie_id", "title"), "movie_id")
    return top_k(titled, [F.desc("n"), F.asc("movie_id")], k).select("movie_id", "title", "n")


def cohort_top_raters(ratings: DataFrame, users: DataFrame,
                      cohort: Column | None = None, k: int = 10) -> DataFrame:
    """The ``k`` cohort members with the most ratings; ties by user_id."""
    n = cohort_ratings(ratings, users, cohort).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return top_k(n, [F.desc("n"), F.asc("user_id")], k)
