"""Documents with similar sets of word n-grams: an exact Jaccard join over token groups.

Similar sets are put into groups, and each group stores the union of its members' n-grams.
How much a query shares with the union bounds what it can share with any member, so only
groups in which that is enough are opened and their members compared (after the token-group
matrix of Li et al., 2021).  The bound is taken twice: over the rarest fifth or so of each
set's n-grams, to tell which groups meet at all, and then over all of them.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.wordpieces import PORTION
from lumenlog.operators.components import connected_components
from lumenlog.operators.hot_keys import HOT_ROWS, join_by_key
from lumenlog.session import bounded_broadcast, materialize
from lumenlog.sources.tables import read_table

WIDTH, PERCENT = 3, 90
#: Counters that tell frequent n-grams from rare ones; their order only affects speed.
COUNTER_BITS = 18
#: N-grams that the members of one group hold together, about.
GROUP_GRAMS = 1 << 17
#: Shared n-grams that are compared at once.
COLUMNS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(raw: bytes, width: int) -> np.ndarray:
    """The distinct ``width``-word n-grams of a UTF-8 text as sorted 64-bit hashes; of a
    shorter text, its words together.  A-Z count as a-z."""
    words = raw.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    found = np.full(n, min(width, len(words)), np.uint64)
    for k in range(min(width, len(words))):
        found = (found ^ word[k:k + n]) * _ODD
        found ^= found >> np.uint64(29)
    return np.unique(found)


def _counters(width: int):
    """Partial counts of documents by the first bits of their n-grams' hashes."""
    def run(batches):
        count = np.zeros(1 << COUNTER_BITS, np.int64)
        held, size = [], 0
        for raw in chain(chain.from_iterable(b["text"].cast(pa.binary()).to_pylist() for b in batches), [None]):
            if raw:
                held.append(gram_hashes(raw, width) >> np.uint64(64 - COUNTER_BITS))
                size += len(held[-1])
            if size > PORTION:
                count += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(count))
                held, size = [], 0
        if held:
            count += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(count))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["counter", "n"])
    return run


def missing(n: int, percent: int) -> int:
    """How many of its ``n`` n-grams a set may have alone and still be similar to another."""
    return n + n * percent // -100


def _leading(width: int, percent: int, count: np.ndarray):
    """Each row's number, its document's number of n-grams, digest of the set, and rarest
    n-grams: twice as many as may be missing and one more, of which similar sets share all
    but the missing ones."""
    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes, digests, leads = [], [], []
            for raw in batch["text"].cast(pa.binary()).to_pylist():
                grams = gram_hashes(raw or b"", width)
                lead = 2 * missing(len(grams), percent) + 1 if len(grams) else 0
                order = np.lexsort([grams, count[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]])
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                leads.append(grams[order[:lead]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(leads, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_shingles", "digest", "lead"])
            row += batch.num_rows
    return run


def _grams(width: int):
    def run(batches):
        for batch in batches:
            found = [gram_hashes(raw, width) for raw in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(g.tobytes()) for g in found], pa.binary()),
                 pa.array([g.view(np.int64) for g in found], pa.list_(pa.int64()))], ["digest", "grams"])
    return run


def _unions(batches):
    """Groups of sets as the union of their n-grams and each member's places in it."""
    for batch in batches:
        unions, sizes, places = [], [], []
        for members in batch["sets"]:
            own = members.values.field("grams")
            union, place = np.unique(own.flatten().to_numpy(), return_inverse=True)
            unions.append(union)
            sizes.append(pc.list_value_length(own).to_numpy())
            places.append(place.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch["group"], pa.array([m.values.field("node") for m in batch["sets"]], pa.list_(pa.int64())),
             pa.array(unions, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())), pa.array(places, pa.list_(pa.int32()))],
            ["group", "nodes", "grams", "sizes", "places"])


def overlaps(union_a: np.ndarray, sizes_a: np.ndarray, places_a: np.ndarray,
             union_b: np.ndarray, sizes_b: np.ndarray, places_b: np.ndarray,
             same: bool, percent: int) -> np.ndarray:
    """Whether each member of one group is similar to each of the other, or of the ``same``."""
    near = np.zeros((len(sizes_a), len(sizes_b)), bool)
    _, in_a, in_b = np.intersect1d(union_a, union_b, assume_unique=True, return_indices=True)
    column = np.full(len(union_a), -1), np.full(len(union_b), -1)
    column[0][in_a] = column[1][in_b] = np.arange(len(in_a))
    opened, entries = [], []
    for sizes, places, own in ((sizes_a, places_a, column[0]), (sizes_b, places_b, column[1])):
        member, at = np.repeat(np.arange(len(sizes)), sizes), own[places]
        member, at = member[at >= 0], at[at >= 0]
        # What a set shares with the other union is the most it can share with a member.
        enough = 100 * np.bincount(member, minlength=len(sizes)) >= percent * sizes
        if not enough.any():
            return near
        number = np.cumsum(enough) - 1
        entries.append((number[member[enough[member]]], at[enough[member]]))
        opened.append(np.flatnonzero(enough))
    shared = np.zeros((len(opened[0]), len(opened[1])), np.float32)
    # Within one group an n-gram of a single member can't be shared.
    both = np.flatnonzero(np.logical_and(*(np.bincount(at, minlength=len(in_a)) > same for _, at in entries)))
    for start in range(0, len(both), COLUMNS):
        some = both[start:start + COLUMNS]
        sides = []
        for (member, at), rows in zip(entries, opened):
            place = np.searchsorted(some, at)
            own = (place < len(some)) & (some[np.minimum(place, len(some) - 1)] == at)
            side = np.zeros((len(rows), len(some)), np.float32)
            side[member[own], place[own]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    total = sizes_a[opened[0], None] + sizes_b[None, opened[1]]
    near[np.ix_(*opened)] = 100 * shared.astype(np.int64) >= percent * (total - shared.astype(np.int64))
    if same:
        np.fill_diagonal(near, True)
    return near


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Entries of ``near`` that connect its rows and columns just as all entries do."""
    links, rows, columns = [], near.any(axis=1), np.ones(near.shape[1], bool)
    while rows.any():
        front = np.flatnonzero(rows)[:1]
        rows[front] = False
        while len(front):
            reached = near[front] & columns
            new = np.flatnonzero(reached.any(axis=0))
            links += zip(front[reached[:, new].argmax(axis=0)].tolist(), new.tolist())
            columns[new] = False
            back = near[:, new] & rows[:, None]
            front = np.flatnonzero(back.any(axis=1))
            links += zip(front.tolist(), new[back[front].argmax(axis=1)].tolist() if len(front) else [])
            rows[front] = False
    return links


def _compare(percent: int):
    """Links between the members of two groups, or within one."""
    def run(batches):
        for batch in batches:
            src, dst = [], []
            for i in range(batch.num_rows):
                sides = [[batch[side].field(f)[i].values for f in ("nodes", "grams", "sizes", "places")] for side in ("a", "b")]
                near = overlaps(*(x.to_numpy() for side in sides for x in side[1:]), batch["same"][i].as_py(), percent)
                found = np.array(spanning_links(near), int).reshape(-1, 2)
                src.append(sides[0][0].take(pa.array(found[:, 0])))
                dst.append(sides[1][0].take(pa.array(found[:, 1])))
            if src:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(src), pa.concat_arrays(dst)], ["src", "dst"])
    return run


def similar_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    ``n_shingles`` is the number of distinct ``width``-word n-grams.  Two documents are linked
    when they share ``percent`` hundredths of the n-grams of both; ``component_id`` is the
    smallest doc_id reachable over links.  Texts without words, null ones too, have no
    n-grams and no links.  Repeated rows stay; rows of one doc_id with different texts are
    documents of their own.  Rows with a null doc_id link nothing.  An empty table gives no
    rows; other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = docs.select("text").mapInArrow(_counters(width), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    count = np.zeros(1 << COUNTER_BITS, np.int64)  # a row for each counter at most
    count[counted["counter"]] = counted["n"]
    rows = materialize(docs.mapInArrow(_leading(width, percent, count),
                                       "row long, doc_id long, n_shingles long, digest binary, lead array<long>"))

    # Equal sets become one node, named by its first row.
    sets = materialize(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"), F.count("digest").alias("copies")))
    often = F.col("copies") >= HOT_ROWS
    others = join_by_key(rows.select("row", "digest"), sets.where("copies > 1"), "digest", often).where("row <> node").select("row")
    leads = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").join(bounded_broadcast(materialize(others)), "row", "left_anti") \
        .select(F.col("row").alias("node"), F.explode("lead").alias("gram"))
    shared = materialize(leads.groupBy("gram").agg(F.count("gram").alias("n_sets")).where("n_sets > 1"))
    # Two similar sets share as many leading n-grams as the smaller one may miss, and one more.
    needed = F.floor((F.col("n") * percent + 99) / 100)
    of_partner = needed - F.floor((needed * percent + 99) / 100) + 1
    met = join_by_key(leads, shared, "gram", F.col("n_sets") >= HOT_ROWS).groupBy("node").agg(F.collect_list("gram").alias("met")) \
        .join(sets, "node").withColumn("least", of_partner).where(F.size("met") >= F.col("least"))
    met = materialize(met.select("node", "digest", "id", "n", "least", "met", F.array_min("met").alias("home")))
    # A group: sets whose first shared n-gram is the same, dealt out where these are many.
    homes = met.groupBy("home").agg(F.count("home").alias("n_sets"), F.ceil(F.sum("n") / GROUP_GRAMS).alias("blocks"))
    grouped = materialize(join_by_key(met, homes, "home", F.col("n_sets") >= HOT_ROWS).select(
        "node", "digest", "id", "met", "least", F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("group")))

    # Which groups can hold similar sets, by the leading n-grams that they share.
    matrix = grouped.select("group", "least", F.explode("met").alias("gram")).groupBy("group", "gram").agg(F.min("least").alias("least"))
    pairs = matrix.withColumnsRenamed({"group": "one", "least": "of_one"}) \
        .join(matrix.withColumnsRenamed({"group": "other", "least": "of_other"}), "gram").where("one <= other") \
        .groupBy("one", "other").agg(F.count("gram").alias("shared"), F.least(F.min("of_one"), F.min("of_other")).alias("least")) \
        .where("shared >= least").select("one", "other")

    texts = docs.join(bounded_broadcast(grouped.select(F.col("id").alias("doc_id")).distinct()), "doc_id", "left_semi")
    grams = texts.select("text").mapInArrow(_grams(width), "digest binary, grams array<long>")
    groups = materialize(grouped.select("node", "digest", "group").join(grams, "digest")
                         .groupBy("group").agg(F.collect_list(F.struct("node", "grams")).alias("sets"))
                         .mapInArrow(_unions, "group long, nodes array<long>, grams array<long>, sizes array<int>, places array<int>"))
    whole = F.struct("nodes", "grams", "sizes", "places")
    links = pairs.join(groups.select(F.col("group").alias("one"), whole.alias("a")), "one") \
        .join(groups.select(F.col("group").alias("other"), whole.alias("b")), "other") \
        .where((F.col("one") < F.col("other")) | (F.size("a.nodes") > 1)) \
        .select("a", "b", (F.col("one") == F.col("other")).alias("same")) \
        .mapInArrow(_compare(percent), "src long, dst long").where("src <> dst")

    linked = connected_components(links).withColumnRenamed("id", "node")
    # A set without links still gathers its copies.
    named = materialize(sets.join(linked, "node", "left").where("copies > 1 OR component IS NOT NULL")
                        .select("digest", "copies", "id", F.coalesce("component", "node").alias("component")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"), F.count("id").alias("n_sets"))
    named = materialize(join_by_key(named, least, "component", F.col("n_sets") >= HOT_ROWS).select("digest", "copies", "component_id"))
    return join_by_key(rows.drop("lead"), named, "digest", often, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word n-grams."""
    return similar_sets(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
