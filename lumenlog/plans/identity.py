"""Identity resolution: device IDs seen on the same request belong to one person.

Each identified request links its first ID to each of its other IDs (a star, so
a request with k IDs adds k-1 edges, never all k^2 pairs).  Distinct edges feed
the connected-components operator; a person is labelled by the smallest ID of
its component in code-point order.  Placeholder IDs shared by unrelated devices
merge them, exactly as the transitive rule says.

``unified_profiles`` then credits each request's tags (already summed per uid by
``user_profiles``) to the person of the request's primary uid, and lists every ID
of the person as a zero-weight tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.ids import ID_COLUMNS, all_uids, has_any_id
from lumenlog.operators.components import connected_components
from lumenlog.plans.profiles import TAG_INPUTS, user_profiles
from lumenlog.sources.appdict import load_app_dict
from lumenlog.sources.tables import read_table


def id_links(ads: DataFrame) -> DataFrame:
    """Distinct star edges ``(src, dst)`` from each request's first ID to its others,
    plus a self-link for every ID so single-ID requests still name a vertex."""
    ids = ads.where(has_any_id()).select(all_uids().alias("uids"))
    return (ids.select(F.col("uids")[0].alias("src"), F.explode("uids").alias("dst"))
            .distinct())


def resolve_identities(ads: DataFrame) -> DataFrame:
    """``(uid, person)`` for every distinct prefixed ID."""
    links = id_links(ads)
    comps = connected_components(links, src="src", dst="dst")
    return comps.select(F.col("id").alias("uid"), F.col("component").alias("person"))


def unified_profiles(ads: DataFrame, apps: DataFrame, stop_words: DataFrame,
                     identities: DataFrame | None = None) -> DataFrame:
    """Tag weights per (person, tag), with each of the person's IDs as a
    zero-weight tag.  Total weight equals that of the per-uid profiles."""
    people = identities if identities is not None else resolve_identities(ads)
    profiles = user_profiles(ads, apps, stop_words)
    credited = profiles.join(people, "uid").select("person", "tag", "weight")
    id_tags = people.select("person", F.col("uid").alias("tag"),
                            F.lit(0).cast("bigint").alias("weight"))
    return (credited.unionByName(id_tags)
            .groupBy("person", "tag").agg(F.sum("weight").alias("weight")))


# ---------------------------------------------------------------- entry points

def identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_identities(read_table(spark, tables_dir, "ad_log", ID_COLUMNS))


def person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ads = read_table(spark, tables_dir, "ad_log", ID_COLUMNS + TAG_INPUTS)
    apps = load_app_dict(read_table(spark, tables_dir, "app_dict"))
    stops = read_table(spark, tables_dir, "stop_words")
    people = resolve_identities(ads).checkpoint(eager=True)
    return unified_profiles(ads, apps, stops, people)
