"""Near-duplicate documents by SimHash fingerprints (generalised pigeonhole search).

A fingerprint's 64 bits are dealt into parts, correlated bits together.  Each part
gets its own threshold: two fingerprints within t bits agree to within t_i bits on
some part i whenever the thresholds, each plus one, add up to t + 1.  Dynamic
programming picks the thresholds with the fewest expected candidates.  Fingerprints
that agree on a part but for t_i chosen bits meet in one bucket, where their whole
distance is verified.  A bucket reports a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

import math
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.operators.components import connected_components
from lumenlog.session import bounded_broadcast, materialize
from lumenlog.sources.tables import read_table

BITS = 64
SEED = 42
#: Fingerprints looked at to choose parts and thresholds; every one is searched.
PLAN_SAMPLE = 3000
#: Fingerprints of a bucket that one block holds; larger buckets are verified block by block.
BLOCK = 2048


def fingerprint_of(text: str | None, width: int) -> int:
    """The 64-bit SimHash of a text's ``width``-word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - width + 1)
    cut = map(slice, starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cut), repeat(SEED)),
                         np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def run(values: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(v, width) for v in values], dtype="int64")
    return run(text)


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the columns of a 0/1 matrix into ``parts`` groups of nearly equal size,
    each grown from a free bit by the bits most correlated with the group."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    tie = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, out = list(range(bits.shape[1])), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        for _ in range(math.ceil((len(free) + 1) / left) - 1):
            group.append(free.pop(int(np.argmax(tie[np.ix_(free, group)].sum(axis=1)))))
        out.append(sorted(group))
    return out


def choose_thresholds(cost: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds t_i >= -1 (-1: the part is not searched) whose sum of t_i + 1 is
    ``total``, at the least summed ``cost[i][t_i + 1]``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for extra, more in enumerate(row[:total - used + 1]):
                if (sum_ := so_far + more) < step.get(used + extra, (math.inf,))[0]:
                    step[used + extra] = (sum_, [*chosen, extra - 1])
        best = step
    return best[total]


def search_masks(sample: np.ndarray, n: int, distance: int) -> list[int]:
    """The bit masks to bucket ``n`` fingerprints by, so that any two within
    ``distance`` bits agree under one of them; planned on ``sample`` of them."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    scale = (n / max(len(sample), 1)) ** 2 / 2
    plans = []
    for count in range(2, distance + 2):
        parts, cost = correlated_parts(bits.astype(float), count), []
        for part in parts:
            own = bits[:, part].astype(np.float32)
            ones = own.sum(axis=1)
            apart = np.rint(ones[:, None] + ones - 2 * own @ own.T)
            row = [0.0]
            for t in range(min(distance, 2) + 1):
                keys = math.comb(len(part), t)
                chance = sum(math.comb(len(part), k) for k in range(t + 1)) / 2 ** len(part)
                pairs = max(float((apart <= t).sum() - len(sample)) * scale, n * n * chance / 2)
                row.append(100.0 * keys * n + pairs)  # a bucket entry costs about 100 comparisons
            cost.append(row)
        if len(cost) * (len(cost[0]) - 1) > distance:
            plans.append((*choose_thresholds(cost, distance + 1), parts))
    _, thresholds, parts = min(plans, key=lambda p: p[0])
    masks = []
    for t, part in zip(thresholds, parts, strict=True):
        for off in combinations(part, t) if t >= 0 else ():
            masks.append(sum(1 << (BITS - 1 - b) for b in part if b not in off))
    return masks


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the same values as all pairs within ``distance`` bits do."""
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance)
        for j in (near + i + 1).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[b] = a
                links.append((i, j))
    return links


def _verify(distance: int):
    """Links within each bucket of rows that arrive sorted by bucket."""
    def small(code: np.ndarray, value: np.ndarray):
        # All small buckets at once: neighbours one apart, two apart and so on.
        for lag in range(1, len(value)):
            same = code[lag:] == code[:-lag]
            if not same.any():
                return
            near = same & (np.bitwise_count(value[lag:] ^ value[:-lag]) <= distance)
            yield value[:-lag][near], value[lag:][near]

    def run(batches):
        held = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]) \
                if held is not None or batch is not None else None
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            code = table["bucket"].to_numpy()
            end = len(code) if batch is None else int(np.flatnonzero(code != code[-1])[-1:].sum() + 1) \
                if code[0] != code[-1] else 0
            held = table.slice(end).to_batches()[0] if end < len(code) else None
            code, value = code[:end], table["fingerprint"].to_numpy()[:end].view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if end else []
            sizes = np.diff(np.append(starts, end)).astype(int)
            few = np.repeat(sizes <= 32, sizes)
            found = list(small(code[few], value[few])) if end else []
            for start, size in zip(np.asarray(starts)[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
                own = value[start:start + size]
                pairs = np.array(_forest(own, distance), int).reshape(-1, 2)
                found.append((own[pairs[:, 0]], own[pairs[:, 1]]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[k] for f in found]).view(np.int64)) for k in (0, 1)],
                    ["src", "dst"])
    return run


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect the distinct ``fingerprint`` values of
    ``prints`` exactly as all pairs within ``distance`` bits would."""
    n = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).toPandas()["fingerprint"]
    masks = search_masks(sample.to_numpy(np.int64).view(np.uint64), n, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed]))) \
        .select("fingerprint", F.xxhash64("pos", F.col("fingerprint").bitwiseAND(F.col("col"))).alias("bucket"))
    sizes = entries.groupBy("bucket").count().where("count > 1")
    large = sizes.where(F.col("count") > BLOCK).select(
        "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # A bucket of many blocks is verified a pair of blocks at a time.
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    dealt = entries.join(bounded_broadcast(large), "bucket", "left") \
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("fingerprint", F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_verify(distance), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, width: int, distance: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id reachable over links.  Null, empty
    and blank texts have fingerprint zero, which links like any other.  Repeated rows
    stay; an empty table gives no rows; other columns are ignored."""
    prints = materialize(docs.select(F.col("doc_id").cast("long"),
                                     fingerprint(F.col("text"), width).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    if distinct.isEmpty():
        return prints.withColumn("component_id", F.col("doc_id"))
    found = materialize(links(distinct.select("fingerprint"), distance))
    groups = connected_components(found).withColumnRenamed("id", "fingerprint")
    # Only linked fingerprints have a group; every other one stands for itself.
    grouped = materialize(distinct.join(groups, "fingerprint", "left")
                          .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(grouped.join(smallest, "component").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most 4 bits apart."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), 4, 4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
