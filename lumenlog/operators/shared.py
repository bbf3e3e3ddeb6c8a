"""How many neighbours every two members of a graph share.

Members that meet at one centre are paired there and the pairs are counted, partly before
the shuffle.  A centre with many members would have one task pair them all: its members are
dealt into blocks, and each pair of blocks is worked on by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.session import bounded_broadcast, materialize

#: Members of one centre that a task pairs with as many others.
BLOCK_MEMBERS = 2_000


def shared_centres(links: DataFrame, centre: str, member: str, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """``(a, b, shared)`` for every two members a < b with a centre in common; ``shared`` is
    the number of such centres.  Repeated links count once, NULLs not at all."""
    links = materialize(links.select(F.col(centre).alias("centre"), F.col(member).alias("member")).dropna().distinct())
    large = links.groupBy("centre").agg(F.ceil(F.count("member") / block_members).cast("int").alias("blocks")).where("blocks > 1")
    dealt = links.join(bounded_broadcast(large), "centre", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = dealt.select("centre", F.col("own").alias("i"), F.col("other").alias("j"), F.col("member").alias("a"))
    right = dealt.select("centre", F.col("other").alias("i"), F.col("own").alias("j"), F.col("member").alias("b"))
    return left.join(right, ["centre", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
