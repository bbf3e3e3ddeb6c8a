"""Friendship graphs: connected circles of people, and whom to befriend next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.operators.components import connected_components
from lumenlog.operators.hot_keys import HOT_ROWS, join_by_key
from lumenlog.operators.ordering import with_positions
from lumenlog.operators.shared import shared_centres
from lumenlog.session import materialize


def friend_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(component, members)`` per connected group with at least one named
    vertex.  ``vertices`` is ``(id, name)``; a NULL name marks an unlisted vertex,
    which still connects people.  ``component`` is the smallest ID of the group
    (listed or not); ``members`` the listed names in code-point order joined by
    ','.  ``edges`` is ``(src, dst)``, undirected."""
    comps = connected_components(edges, vertices.select("id"), src="src", dst="dst")
    named = vertices.where(F.col("name").isNotNull()).join(comps, "id")
    return named.groupBy("component").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ",").alias("members"))


def friend_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Edges from friend-list lines: the first name is linked to every name on
    its line (itself included, so a lone name is still a vertex)."""
    names = F.filter(F.split(F.col(line_col), " "), lambda w: w != F.lit(""))
    return (lines.select(names.alias("names")).where(F.size("names") > 0)
            .select(F.col("names")[0].alias("src"), F.explode("names").alias("dst"))
            .distinct())


def friend_groups_from_lists(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(component, members)``: the group's smallest name and its distinct
    names, sorted and joined by ','."""
    comps = connected_components(friend_links(lines, line_col), src="src", dst="dst")
    return comps.groupBy("component").agg(
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("members"))


def friend_recommendations(people: DataFrame, edges: DataFrame) -> DataFrame:
    """``(person_id, suggested_id, common_friends, position)``: for each of ``people`` (id)
    the others of them who are no friends yet but share friends, most common friends first,
    then by id.

    ``edges`` is ``(src, dst)``, undirected; repeated edges count once, loops not at all.
    Vertices that are not among ``people`` still count as common friends."""
    friends = materialize(edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    people = materialize(people.select("id").where("id IS NOT NULL").distinct())
    both_ways = friends.unionByName(friends.select(F.col("a").alias("b"), F.col("b").alias("a")))
    listed = both_ways.join(people.withColumnRenamed("id", "b"), "b", "left_semi")
    strangers = shared_centres(listed, "a", "b").join(friends, ["a", "b"], "left_anti")
    suggested = strangers.select(F.explode(F.array(
        F.struct(F.col("a").alias("person_id"), F.col("b").alias("suggested_id"), "shared"),
        F.struct(F.col("b").alias("person_id"), F.col("a").alias("suggested_id"), "shared"))).alias("s")).select("s.*")
    # Positions in one order over all people, less those before each person: nobody's list has
    # to fit one task.
    placed = with_positions(suggested, [F.asc("person_id"), F.desc("shared"), F.asc("suggested_id")], "place")
    starts = placed.groupBy("person_id").agg(F.min("place").alias("start"), F.count("place").alias("n"))
    return join_by_key(placed, starts, "person_id", F.col("n") >= HOT_ROWS).select(
        "person_id", "suggested_id", F.col("shared").alias("common_friends"), (F.col("place") - F.col("start") + 1).cast("int").alias("position"))
