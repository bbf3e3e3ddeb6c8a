"""Packing documents into fixed-length training sequences (harmonic packing).

A document becomes its token ids and one closing id.  Whole sequences are cut off
first.  What remains is cut into pieces whose lengths lie just below the capacity
divided by a whole number k; pieces of class k share a sequence k at a time.  A
class fills its sequences by counting alone, so workers pack independently, and a
short final pass packs what they leave over.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.wordpieces import WordMemory
from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

CAPACITY = 1024
END_ID = 0
#: A piece may leave this share of its part of a sequence unused before it is cut again.
SLACK = 0.02
PIECES_PER_WORKER = 200_000

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
# Sequence numbers: those cut off whole lie below 2^62, those filled by workers above.
_ROOM = 34
_PACKED = 1 << 62


@cache
def _memory(tokenizer_file: str) -> WordMemory:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    newline, = tokenizer.encode("\n", add_special_tokens=False).ids
    lead = np.uint32(newline).tobytes()

    def texts(values: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(values, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def words(values: list[str]) -> list[bytes]:
        # Many words a call, one a line; the ids are cut apart at the line breaks.
        out = []
        for at in range(0, len(values), 512):
            some = values[at:at + 512]
            lines = "\n".join([u[1:] if u[0] == "\n" else " " + u for u in some])
            found, = tokenizer.encode_batch_fast([lines], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == newline), len(ids))
            begin, raw = 0, ids.tobytes()
            for unit, end in zip(some, ends.tolist(), strict=True):
                word = raw[4 * begin:4 * end]
                out.append(lead + word if unit[0] == "\n" else word)
                begin = end + 1
        return out

    return WordMemory(words, texts)


@cache
def piece_lengths(rest: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """How a rest shorter than a sequence is cut: each length n leaves at most
    ``SLACK`` of a sequence unused when ``capacity // n`` such pieces share one."""
    cut = []
    while rest:
        count = capacity // rest
        take = rest if count * rest >= (1 - SLACK) * capacity else capacity // (count + 1)
        cut.append(take)
        rest -= take
    return tuple(cut)


def _pieces(tokenizer_file: str, capacity: int):
    def run(batches):
        memory = _memory(tokenizer_file)
        sequence = TaskContext.get().partitionId() << _ROOM
        end = np.uint32(END_ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   memory.ids(batch["text"].to_pylist())):
                ids = memoryview(ids + end)
                total, start = len(ids) // 4, 0
                for length in (*[capacity] * (total // capacity),
                               *piece_lengths(total % capacity, capacity)):
                    whole = length == capacity
                    rows.append((doc_id, start, length,
                                 zlib.crc32(ids[4 * start:4 * (start + length)]), total,
                                 sequence if whole else None, 0 if whole else None))
                    sequence += whole
                    start += length
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _PIECE.split(", ")])
    return run


def _fill(level: int, last: bool, capacity: int):
    """Pack one worker's pieces: class k fills a sequence with k pieces.  In the
    last pass the incomplete sequences' pieces share sequences across classes."""
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=False,
                                    ignore_index=True)
        length = pieces["length"].to_numpy()
        share = capacity // length
        place = pieces.groupby(share).cumcount().to_numpy()
        size = pd.Series(share).map(pd.Series(share).value_counts()).to_numpy()
        full = place // share < size // share
        bins = pd.factorize(pd.Series(share * (len(pieces) + 1) + place // share))[0]
        if last:
            room: dict[int, list[int]] = defaultdict(list)  # sequences by free tokens
            number = int(bins.max()) + 1
            for i in np.flatnonzero(~full).tolist():
                need = int(length[i])
                free = min((f for f, held in room.items() if held and f >= need), default=None)
                if free is None:
                    free, number = capacity, number + 1
                    room[free].append(number)
                bins[i] = room[free].pop()
                room[free - need].append(int(bins[i]))
            full[:] = True
        base = _PACKED + (((level << 20) + int(key[0])) << _ROOM)
        pieces["offset"] = (pieces.groupby(bins)["length"].cumsum() - length).where(full)
        pieces["sequence_id"] = pd.Series(bins + np.int64(0)).astype("Int64").add(base).where(full)
        return pieces.drop(columns="worker").astype({"offset": "Int64"})
    return run


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` ids.

    Returns a row per piece: its document, first id's position, length, CRC-32 of
    its ids, the document's length, and its sequence and offset there.  A null or
    empty text is the closing id alone; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored."""
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Stored once: sequence numbers stay as they are if a lost task is run again.
    cut = materialize(source.mapInArrow(_pieces(tokenizer_file, capacity), _PIECE))
    packed, rest, level = cut.where("sequence_id IS NOT NULL"), cut.where("sequence_id IS NULL"), 0
    workers = 0
    while n := rest.count():
        # Each pass has half the workers of the last at most, so the passes end.
        workers = min(math.ceil(n / PIECES_PER_WORKER), max(1, workers // 2) if level else n)
        filled = materialize(
            rest.withColumn("worker", F.pmod(F.xxhash64("doc_id", "start", F.lit(level)), F.lit(workers)))
            .groupBy("worker").applyInPandas(_fill(level, workers == 1, capacity), _PIECE))
        packed = packed.unionByName(filled.where("sequence_id IS NOT NULL"))
        rest, level = filled.where("sequence_id IS NULL"), level + 1
    return packed


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 ids of the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                os.path.join(folder, "byte_bpe_50k.json"))
