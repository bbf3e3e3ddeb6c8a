"""Alignment of two tokenizers' tokens over the same bytes of each document.

Both token sequences are walked with one pointer each, in lockstep: a numpy state vector
holds the pointers of all documents of a batch, and every step links the two tokens under
each pair of pointers, notes a cut where both end, and moves on whichever ends first.
Documents that are done leave the state.  A long document is walked in several stretches at
once, so that no step waits for it.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.wordpieces import portions
from lumenlog.session import fits_broadcast, materialize
from lumenlog.sources.tables import read_table

#: First tokenizer's tokens that one pair of pointers walks over.
STRETCH = 512
#: Pairs of token ids whose counts are broadcast at once; more are looked up in several parts.
MAX_PAIRS = 2_000_000

_ROW = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Vocabulary:
    """The bytes of each token, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens], np.int64)
        # An id in decimal digits, right-aligned, with room for a mark behind it.
        self.digits = np.array([list(b"%6d\0" % i) for i in range(len(tokens))], np.uint8)

    def spells(self, ids: list[int], raw: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == raw


@cache
def _byte_level(path: str):
    """Encoder of texts and vocabulary of a byte-level BPE tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    tokens = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return encode, Vocabulary(tokens)


@cache
def _pieces(path: str):
    """Encoder of texts, which puts a space in front, and vocabulary of a sentence-piece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return lambda texts: model.encode(texts, num_threads=1), Vocabulary(tokens)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, documents: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, ...]:
    """Links and cuts of token sequences that spell the same bytes.

    ``a_ends`` and ``b_ends`` are the ends of all documents' tokens in their joined bytes, and
    ``documents`` counts the first tokenizer's tokens of each document.  Returns the places of
    the linked tokens (a, b) and of the tokens that end together (a, b)."""
    # A pair of pointers starts at every document and within long ones.
    first = np.cumsum(documents) - documents
    each = -(-documents // stretch)
    start = np.repeat(first - (np.cumsum(each) - each) * stretch, each) + np.arange(each.sum()) * stretch
    begin = np.where(start > 0, a_ends[start - 1], 0)
    stop = np.append(begin[1:], a_ends[-1:])
    a, b = start, np.searchsorted(b_ends, begin, "right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        end_a, end_b = a_ends[a], b_ends[b]
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        on = np.minimum(end_a, end_b) < stop
        a, b, stop = (a + (end_a <= end_b))[on], (b + (end_b <= end_a))[on], stop[on]
    return tuple(np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64)
                 for found in (links, cuts) for k in (0, 1))


def _grouped_ids(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray],
                 vocabularies: tuple[Vocabulary, Vocabulary]) -> tuple[np.ndarray, np.ndarray]:
    """All groups written as ``a1,a2|b1;`` in bytes, and where each group's text ends."""
    group, marks = [], []
    for own, cut, mark in zip(ids, cuts, b"|;"):
        size = np.diff(cut, prepend=-1)
        group.append(np.repeat(np.arange(len(cut)), size))
        after = np.full(len(own), ord(","), np.uint8)
        after[cut] = mark
        marks.append(after)
    order = np.argsort(np.concatenate(group), kind="stable")  # a group's first ids come first
    text = np.concatenate([v.digits[own] for v, own in zip(vocabularies, ids)])
    text[:, -1] = np.concatenate(marks)
    text = text[order]
    shown = text != ord(" ")
    last = np.cumsum(np.bincount(np.concatenate(group), minlength=len(cuts[0]))) - 1
    return text[shown], np.cumsum(shown.sum(axis=1))[last]


def _align(a_file: str, b_file: str):
    """A row per document: its counts, the digest of its groups, and its linked pairs of ids."""
    def solve(held: list[tuple[int, str]], row: int) -> pa.RecordBatch:
        (encode_a, words), (encode_b, pieces) = _byte_level(a_file), _pieces(b_file)
        own = [i for i, (_, text) in enumerate(held) if text]
        spelt = [(i, a, b) for i, a, b in zip(own, encode_a([" " + held[i][1] for i in own]), encode_b([held[i][1] for i in own]))
                 if words.spells(a, raw := b" " + held[i][1].encode()) and pieces.spells(b, raw)]
        counts = np.zeros((4, len(held)), np.int64)
        digests, pairs, times = [""] * len(held), [[]] * len(held), [[]] * len(held)
        if spelt:
            rows = np.array([i for i, _, _ in spelt])
            sizes = [np.array([len(x[k]) for x in spelt]) for k in (1, 2)]
            a, b = (np.concatenate([np.array(x[k], np.int64) for x in spelt]) for k in (1, 2))
            a_link, b_link, a_cut, b_cut = lockstep(np.cumsum(words.size[a]), np.cumsum(pieces.size[b]), sizes[0])
            a_cut, b_cut = np.sort(a_cut), np.sort(b_cut)
            owner = np.repeat(np.arange(len(spelt)), sizes[0])
            n_groups = np.bincount(owner[a_cut], minlength=len(spelt))
            counts[:, rows] = *sizes, n_groups, np.bincount(owner[a_link], minlength=len(spelt))
            # The same pair of ids in one document becomes one entry.
            linked = np.stack([owner[a_link], a[a_link] << 32 | b[b_link]])
            linked = linked[:, np.lexsort(linked[::-1])]
            new = np.flatnonzero(np.concatenate([[True], (linked[:, 1:] != linked[:, :-1]).any(axis=0)]))
            often = np.diff(np.append(new, linked.shape[1])).astype(np.int32)
            at = np.searchsorted(linked[0, new], np.arange(len(spelt) + 1))
            text, ends = _grouped_ids((a, b), (a_cut, b_cut), (words, pieces))
            ends = np.append(0, ends[np.cumsum(n_groups) - 1])
            for k, i in enumerate(rows.tolist()):
                pairs[i], times[i] = linked[1, new[at[k]:at[k + 1]]], often[at[k]:at[k + 1]]
                digests[i] = hashlib.sha256(text[ends[k]:ends[k + 1] - 1]).hexdigest()  # without the last mark
        return pa.RecordBatch.from_arrays(
            [pa.array(row + np.arange(len(held))), pa.array([d for d, _ in held], pa.int64()), *map(pa.array, counts), pa.array(digests),
             pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))], [c.split()[0] for c in _ROW.split(", ")])

    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, at = batch["doc_id"].to_pylist(), 0
            for texts in portions([t or "" for t in batch["text"].to_pylist()]):
                yield solve(list(zip(ids[at:at + len(texts)], texts)), row)
                at, row = at + len(texts), row + len(texts)
    return run


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """A row for each row of ``docs`` (doc_id, text) with the alignment of two tokenizers.

    ``a_file`` is a byte-level BPE tokenizer, ``b_file`` a sentence-piece model; both encode
    a space and the text.  ``n_a`` and ``n_b`` count their tokens, ``n_groups`` the stretches
    between byte offsets where tokens of both end, ``n_links`` the pairs of tokens that
    overlap.  The count of a pair of ids is the number of documents that link it anywhere:
    ``n_best`` are the links whose count is the highest of their first id, and ``count_sum``
    is the sum over all links.  ``groups_sha256`` is the digest of the groups' ids.

    Null and empty texts, and texts that a tokenizer doesn't spell byte by byte, have zeros
    and an empty digest.  Repeated rows are documents of their own; an empty table gives no
    rows; other columns are ignored."""
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = materialize(source.mapInArrow(_align(a_file, b_file), _ROW))
    pair = F.explode("pairs").alias("pair")
    counted = materialize(rows.select(pair).groupBy("pair").agg(F.count("pair").alias("count")))
    first = F.shiftright("pair", 32)
    highest = counted.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    counted = materialize(counted.join(highest, first == F.col("first"))
                          .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    # A lookup table that fits is broadcast whole, a larger one part after part: the links stay
    # where they are, however often one pair occurs.
    parts = 1 if fits_broadcast(counted, max_pairs) else -(-counted.count() // max_pairs) + 1
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times")
    sums = None
    for part in range(parts):
        own = F.broadcast(counted.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part) if parts > 1 else counted)
        found = links.join(own, F.col("pairs") == F.col("pair")).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        sums = found if sums is None else sums.unionByName(found)
    if parts > 1:
        sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of the byte-level and the sentence-piece vocabulary over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                          os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
