"""Removing long byte strings that occur more than once (blockwise suffix sorting).

Texts are cut at anchors: of each window of ``length`` bytes, the short string with the
smallest hash.  Equal windows have equal anchors at equal offsets.  Windows whose anchor lies
at about the same offset share a long core around it, so only windows whose core occurs twice
can repeat, and these form a suffix bucket.  Cores are compared as bare numbers first; text is
only fetched for buckets.  A task sorts one bucket after another.  Suffixes that agree on their first bytes are told apart by
ranks worked out beforehand for a difference-cover sample: for any two suffixes some shift
below the period leads both to sampled places.  Only the sample's ranks and one bucket are
in memory (Burkhardt and Kärkkäinen, 2003; Kärkkäinen, 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.spans import merged_spans
from lumenlog.operators.hot_keys import HOT_ROWS, join_by_key
from lumenlog.session import bounded_broadcast, fits_broadcast, materialize
from lumenlog.sources.tables import read_table

LENGTH = 400
#: Bytes of an anchor at most; of short strings it is a third.
ANCHOR = 64
#: Ranges of an anchor's offset in its window that make buckets of their own.
SLICES = 2
#: Period of the difference cover.
PERIOD = 32
#: The shortest strings that can be looked for.
MIN_LENGTH = 3 * PERIOD
#: Bytes of text that are hashed, and bytes of buckets that are sorted, at once.
CHUNK_BYTES, BLOCK_BYTES = 1 << 19, 1 << 20
#: Bytes of text up to which a bucket is sorted.  Windows of a larger one are dealt out by a
#: 128-bit digest of their own and counted.
BUCKET_BYTES = 1 << 21

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def difference_cover(period: int) -> list[int]:
    """Residues such that every difference modulo ``period`` is one of two of them."""
    cover, missing = [0, 1], set(range(2, period // 2 + 1))
    while missing:
        best = max(range(period), key=lambda c: len(
            missing & {d for x in cover for d in ((c - x) % period, (x - c) % period)}))
        missing -= {d for x in cover for d in ((best - x) % period, (x - best) % period)}
        cover.append(best)
    return sorted(cover)


COVER = np.array(difference_cover(PERIOD))
#: SHIFT[a, b]: the least shift that leads places a and b (modulo the period) into the cover.
SHIFT = np.array([[next(s for s in range(PERIOD) if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(COVER.tolist()))
                   for b in range(PERIOD)] for a in range(PERIOD)])


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``length`` bytes, by doubling."""
    h, size = (data.astype(np.uint64) + np.uint64(1)) * _ODD[0], 1
    while size < length:
        step = min(size, length - size)
        left = h[:-step] * _ODD[1]
        left ^= left >> np.uint64(29)
        left += h[step:]
        left *= _ODD[0]
        left ^= left >> np.uint64(32)
        h, size = left, size + step
    return h


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of one bucket: first window, number of windows, hash of the bucket, and
    where the core of these windows starts."""
    anchor_size = min(ANCHOR, length // 3)
    h = string_hashes(data, anchor_size)
    place_bits = np.uint64(max(1, int(len(h)).bit_length()))
    low = (h >> place_bits << place_bits) | np.arange(len(h), dtype=np.uint64)
    size, width = 1, length - anchor_size + 1
    while size < width:
        step = min(size, width - size)
        low, size = np.minimum(low[:-step], low[step:]), size + step
    anchor = (low & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    reach = -(-width // SLICES)
    part = (anchor - np.arange(len(anchor))) // reach
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
    # All windows of a run hold the bytes from the last one's start to the first one's end,
    # had it as many windows as a run can have.
    core = anchor[first] - part[first] * reach
    bucket = string_hashes(data, length - reach + 1)[core] + part[first].astype(np.uint64) * _ODD[1]
    return first, np.diff(np.append(first, len(anchor))), bucket, core


def _runs(length: int):
    """Anchored runs of every text with a number for the place of their core, several short texts or a part of a long one at a time."""
    def pieces(batch) -> Iterator[tuple[bytes, int, bytes]]:
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            raw = text.encode()
            for at in range(0, len(raw) - length + 1, CHUNK_BYTES):
                yield key, at, raw[at:at + CHUNK_BYTES + length - 1]

    def found(held: list[tuple[bytes, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(raw) for _, _, raw in held])
        first, count, bucket, core = anchored_runs(np.frombuffer(b"".join(r for _, _, r in held), np.uint8), length)
        # Windows that reach over a text's end are cut away, and runs fall apart there.
        ends = np.cumsum(sizes)
        begins = ends - sizes
        owner = np.searchsorted(ends, first, "right")
        last = np.searchsorted(ends, first + count - 1, "right")
        rows = np.concatenate([np.arange(len(first)), np.flatnonzero(last > owner)])
        owner = np.concatenate([owner, last[last > owner]])
        start = np.maximum(first[rows], begins[owner])
        stop = np.minimum(first[rows] + count[rows], ends[owner] - length + 1)
        own = np.flatnonzero(stop > start)
        own = own[np.argsort(start[own])]
        rows, owner, start, stop = rows[own], owner[own], start[own], stop[own]
        # In periodic text one run of a bucket follows the other; they become one.
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (bucket[rows[1:]] != bucket[rows[:-1]])]))[:len(rows)]
        again = np.diff(np.append(new, len(rows))) > 1
        stop = stop[np.append(new[1:], len(rows))[:len(new)] - 1]
        rows, owner, start = rows[new], owner[new], start[new]
        offset = np.array([at for _, at, _ in held])[owner] - begins[owner]
        text = np.array([int.from_bytes(k[:8], "little") for k, _, _ in held], np.uint64)[owner]
        place = text + (core[rows] + offset).astype(np.uint64) * _ODD[0]
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in held], pa.binary()).take(pa.array(owner)), pa.array(bucket[rows].view(np.int64)),
             pa.array(place.view(np.int64)), pa.array(again), pa.array(start + offset), pa.array(stop - start)],
            ["key", "bucket", "place", "again", "start", "windows"])

    def run(batches):
        held, size = [], 0
        for piece in chain.from_iterable(map(pieces, batches)):
            held.append(piece)
            size += len(piece[2])
            if size >= CHUNK_BYTES:
                yield found(held)
                held, size = [], 0
        if held:
            yield found(held)
    return run


def sample_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the ``depth``-byte string at each place of the difference cover, by doubling
    from the first ``PERIOD`` bytes; other places stay 0.  ``words`` has the eight bytes at
    each place as one number."""
    places = np.flatnonzero(np.isin(np.arange(len(words)) % PERIOD, COVER))
    rank = np.zeros(len(words) + depth, np.int64)

    def ranked(keys: list[np.ndarray]) -> np.ndarray:
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), np.int64)
        new[order[1:]] = np.cumsum(np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0))
        return new

    padded = np.append(words, np.zeros(PERIOD, words.dtype))
    rank[places] = ranked([padded[places + s] for s in range(0, PERIOD, 8)]) + 1
    size = PERIOD
    while size < depth:
        rank[places] = ranked([rank[places], rank[places + size]]) + 1
        size *= 2
    return rank


def repeated_suffixes(text: np.ndarray, places: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """Whether each of ``places`` starts a string of ``length`` bytes that another place of
    its bucket starts as well."""
    shifted = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | shifted[k:k + len(text)]
    depth = PERIOD
    while 2 * depth + PERIOD <= length:
        depth *= 2
    rank = sample_ranks(words, depth)
    found = np.zeros(len(places), bool)
    # Sorted by their first eight bytes, suffixes fall into ties.
    order = np.lexsort([words[places], bucket])
    tie = np.cumsum(np.concatenate([[0], (bucket[order[1:]] != bucket[order[:-1]])
                                    | (words[places[order[1:]]] != words[places[order[:-1]]])]))
    # Quicksort of all ties at once: each tie is parted by comparison with its middle one.
    # Sampled strings that overlap reach from a suffix's first bytes to its last.
    tail = length - depth - PERIOD
    steps = (*range(0, tail, depth - PERIOD), tail)
    while len(order):
        size = np.bincount(tie)
        alone = size[tie] == 1
        order, tie = order[~alone], tie[~alone]
        if not len(order):
            break
        first = np.flatnonzero(np.concatenate([[True], tie[1:] != tie[:-1]]))
        size = np.diff(np.append(first, len(tie)))
        here, pivot = places[order], places[np.repeat(order[first + size // 2], size)]
        side = np.zeros(len(order), np.int8)

        def compare(a: np.ndarray, b: np.ndarray) -> None:
            np.copyto(side, (a > b).astype(np.int8) - (a < b), where=side == 0)

        for s in range(8, PERIOD, 8):
            compare(words[here + s], words[pivot + s])
        for s in steps:
            shift = s + SHIFT[(here + s) % PERIOD, (pivot + s) % PERIOD]
            compare(rank[here + shift], rank[pivot + shift])
        for s in range(length - PERIOD, length, 8):
            compare(words[here + s], words[pivot + s])
        equal = side == 0
        twins = np.add.reduceat(equal, first, dtype=np.int64)
        found[order[equal & np.repeat(twins > 1, size)]] = True
        order, tie, side = order[~equal], tie[~equal], side[~equal]
        again = np.lexsort([side, tie])
        order, tie, side = order[again], tie[again], side[again]
        tie = np.cumsum(np.concatenate([[0], (tie[1:] != tie[:-1]) | (side[1:] != side[:-1])]))[:len(order)]
    return found


def _spans(keys, starts: np.ndarray, windows: np.ndarray, found: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of repeated windows as byte spans; ``found`` has the rows' windows in a row."""
    ends = np.cumsum(windows)
    row = np.repeat(np.arange(len(windows)), windows)
    edge = np.concatenate([[True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(edge)
    size = np.diff(np.append(first, len(found)))
    first, size = first[found[first]], size[found[first]]
    own = row[first]
    start = starts[own] + first - (ends - windows)[own]
    return pa.RecordBatch.from_arrays([keys.take(pa.array(own)), pa.array(start), pa.array(start + size + length - 1)],
                                      ["key", "start", "stop"])


def _sort_buckets(length: int):
    """Repeated spans of rows that arrive sorted by bucket."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        windows, bucket = table["windows"].to_numpy(), table["bucket"].to_numpy()
        raw = table["piece"].to_pylist()
        begins = np.cumsum([0, *map(len, raw)])[:-1]
        text = np.frombuffer(b"".join(raw), np.uint8)
        place = np.arange(windows.sum()) + np.repeat(begins - np.cumsum(windows) + windows, windows)
        code = np.unique(bucket, return_inverse=True)[1]
        found = repeated_suffixes(text, place, np.repeat(code, windows), length)
        return _spans(table["key"].combine_chunks(), table["start"].to_numpy(), windows, found, length)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            at, bucket = 0, batch["bucket"].to_numpy()
            ends = np.append(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket))
            if held and len(bucket) and held[-1]["bucket"][-1].as_py() != bucket[0] and size >= BLOCK_BYTES:
                yield solve(pa.Table.from_batches(held))
                held, size = [], 0
            bytes_to = np.cumsum(pc.binary_length(batch["piece"]).to_numpy())
            for end in ends[:-1].tolist():  # a bucket may go on in the next batch
                if size + bytes_to[end - 1] - (bytes_to[at - 1] if at else 0) >= BLOCK_BYTES:
                    yield solve(pa.Table.from_batches([*held, batch.slice(at, end - at)]))
                    held, size, at = [], 0, end
            if at < len(bucket):
                held.append(batch.slice(at))
                size += bytes_to[-1] - (bytes_to[at - 1] if at else 0)
        if held:
            yield solve(pa.Table.from_batches(held))
    return run


def _window_digests(length: int):
    """Each window of a large bucket by a digest of its whole string."""
    def run(batches):
        for batch in batches:
            for key, start, raw in zip(*(batch[c].to_pylist() for c in ("key", "start", "piece"))):
                data = np.frombuffer(raw, np.uint8)
                first, second = string_hashes(data, length), string_hashes(data ^ 0x5A, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(first), pa.binary()), pa.array(start + np.arange(len(first))), pa.array(first.view(np.int64)),
                     pa.array(second.view(np.int64))], ["key", "start", "first", "second"])
    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(key, spans)``: the byte spans of each distinct text of ``docs`` (key, text) that
    are covered by strings of ``length`` bytes found elsewhere in these texts.  ``key`` is a
    digest of the text."""
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    runs = docs.where(F.octet_length("text") >= length) \
        .mapInArrow(_runs(length), "key binary, bucket long, place long, again boolean, start long, windows long")
    # Copies of a text have the same places, so a bucket with two places is more than copies.
    often = materialize(runs.groupBy("bucket").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                                   F.max("again").alias("again"), F.count("place").alias("n"))
                        .where("low <> high OR again").select("bucket", "n"))
    met = runs.join(F.broadcast(often), "bucket") if fits_broadcast(often) \
        else join_by_key(runs, often, "bucket", F.col("n") >= HOT_ROWS)
    met = materialize(met.select("key", "bucket", "start", "windows").distinct())
    sizes = met.groupBy("bucket").agg(F.sum(F.col("windows") + length - 1).alias("size"), F.count("start").alias("n"))
    wanted = join_by_key(met, materialize(sizes), "bucket", F.col("n") >= HOT_ROWS).groupBy("key") \
        .agg(F.collect_list(F.struct("bucket", "start", "windows", "size")).alias("runs"))
    texts = docs.join(bounded_broadcast(met.select("key").distinct()), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    raw = F.encode("text", "UTF-8")
    pieces = texts.join(wanted, "key").select("key", raw.alias("raw"), F.explode("runs").alias("r")) \
        .select("key", "r.*", F.substring("raw", F.col("r.start").cast("int") + 1,
                                          (F.col("r.windows") + length - 1).cast("int")).alias("piece"))
    pieces = materialize(pieces)
    found = pieces.where(F.col("size") <= bucket_bytes).drop("size") \
        .repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_sort_buckets(length), "key binary, start long, stop long")
    rest = pieces.where(F.col("size") > bucket_bytes)
    if not rest.isEmpty():
        windows = rest.mapInArrow(_window_digests(length), "key binary, start long, first long, second long")
        twice = windows.groupBy("first", "second").count().where("count > 1").drop("count")
        found = found.unionByName(windows.join(twice, ["first", "second"])
                                  .select("key", "start", (F.col("start") + length).alias("stop")))
    return merged_spans(found, "key")


def _without(raw: Column, spans: Column) -> Column:
    """The bytes between the spans, put together."""
    def gap(span: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"]).cast("int")
        return F.struct(start.alias("start"), (span["start"] - start).cast("int").alias("size"))
    last = F.element_at(spans, -1)["stop"].cast("int")
    return F.concat(F.aggregate(F.transform(spans, gap), F.encode(F.lit(""), "UTF-8"), lambda kept, g: F.concat(
        kept, F.substring(raw, g["start"] + 1, g["size"]))),
        F.substring(raw, last + 1, F.octet_length(raw) - last))


def text_between(text: Column, spans: Column) -> Column:
    """``text`` without the byte runs ``spans``; a character that a run splits goes whole."""
    @F.pandas_udf("string")
    def run(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for value, cut in zip(texts, cuts):
            raw, at, kept = value.encode(), 0, []
            for span in cut:
                start, stop = span["start"], span["stop"]
                while start and raw[start] & 0xC0 == 0x80:
                    start -= 1
                while stop < len(raw) and raw[stop] & 0xC0 == 0x80:
                    stop += 1
                kept.append(raw[at:start])
                at = stop
            out.append(b"".join([*kept, raw[at:]]).decode())
        return pd.Series(out, dtype=object)
    return run(text, spans)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with ``n_bytes``, ``spans`` and ``kept`` after their columns.

    ``spans`` are the removed byte runs: all that is covered by a string of ``length``
    bytes that starts anywhere else too, its own text included.  ``kept`` is what remains
    of the UTF-8 bytes.  A null text counts as empty and becomes so; shorter texts stay
    whole; of repeated rows each is a copy of the other.  Only ``text`` is looked at; other
    columns pass through, except three under the new names, which are replaced."""
    rest = [c for c in docs.columns if c not in ("text", "n_bytes", "spans", "kept")]
    source = docs.select(*[F.col(f"`{c}`") for c in rest], F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("__key", F.unhex(F.md5("text")))
    texts = source.select(F.col("__key").alias("key"), "text")
    copies = texts.groupBy("key").agg(F.count("key").alias("copies"), F.first("text").alias("text"))
    size = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("stop")))
    removed = F.when((F.col("copies") > 1) & (size >= length), whole) \
        .otherwise(F.coalesce("spans", F.slice(whole, 1, 0)))
    by_text = copies.join(repeated_spans(texts, length), "key", "left") \
        .select(F.col("key").alias("__key"), "text", size.alias("n_bytes"), removed.alias("spans"))
    raw = F.encode("text", "UTF-8")
    kept = F.when(F.size("spans") == 0, raw).otherwise(_without(raw, F.col("spans")))
    return source.drop("text").join(by_text, "__key") \
        .select(*[F.col(f"`{c}`") for c in docs.columns if c in rest or c == "text"], "n_bytes", "spans", kept.alias("kept"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents keep without strings of 400 bytes that occur twice or more."""
    found = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
