"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

Encoding: every new word becomes one row per byte (word, position, token).  A
recursive query joins neighbouring tokens with the merge table and contracts each
word's merge of lowest rank, leftmost first, until no word has a merge left.
Decoding: token rows join the vocabulary and are put together in order.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.wordpieces import WordMemory, gathered, portions
from lumenlog.sources.tables import read_table

#: How a text falls into words that are encoded separately (published with the vocabulary).
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: White space as Unicode defines it; Python's ``\s`` also takes four control characters.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
#: Words of more bytes than this are merged a whole run at a time.
LONG_WORD = 48
#: Bytes of words that one recursive query encodes, and token rows one query decodes.
BYTES_PER_QUERY = 400_000
TOKENS_PER_QUERY = 200_000

# A token row knows the rank at which it merges with the token after it.  Each step
# contracts one place a word and keeps the words that still have a merge.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE step AS (
    SELECT 0 AS turn, word, pos, token, m.rank
    FROM bytes_of_words LEFT JOIN merges m ON m.first = token AND m.second = following
  UNION ALL
    SELECT turn, word, pos, token, m.rank
    FROM (
      SELECT turn + 1 AS turn, word, pos,
             CASE WHEN pos = spot THEN low ELSE token END AS token,
             CASE WHEN pos = spot THEN CASE WHEN word2 = word THEN token2 END
                  WHEN word1 = word THEN CASE WHEN pos1 = spot THEN low ELSE token1 END
             END AS following
      FROM (SELECT turn, s.word, pos, token, low, spot,
                   lead(token) OVER w AS token1, lead(token, 2) OVER w AS token2,
                   lead(s.word) OVER w AS word1, lead(s.word, 2) OVER w AS word2,
                   lead(pos) OVER w AS pos1, lag(pos) OVER w AS pos_before
            FROM step s JOIN (
              SELECT word, (best >> 32)::INTEGER AS low, (best & 4294967295)::INTEGER AS spot
              FROM (SELECT word, min((rank::BIGINT << 32) + pos) AS best
                    FROM step WHERE rank IS NOT NULL GROUP BY word)) b ON b.word = s.word
            WINDOW w AS (ORDER BY pos))
      WHERE pos_before IS DISTINCT FROM spot)
    LEFT JOIN merges m ON m.first = token AND m.second = following
)
SELECT word, token
FROM step JOIN (SELECT word, max(turn) AS turn FROM step GROUP BY word) USING (word, turn)
ORDER BY pos
"""

# The same for long words, where a run of equal tokens may be long as well: every second
# place of a run is contracted at once, from the left.
MERGE_RUNS_UNTIL_FIXPOINT = """
WITH RECURSIVE step AS (
    SELECT 0 AS turn, word, pos, token FROM bytes_of_words
  UNION ALL
    SELECT turn + 1, word, pos, CASE WHEN merged THEN low ELSE token END
    FROM (
      SELECT *, coalesce(lag(merged) OVER w, false) AS absorbed
      FROM (
        SELECT *, rank = low AND (pos_in_word - coalesce(max(CASE WHEN rank IS DISTINCT FROM low
                 THEN pos_in_word END) OVER (w ROWS UNBOUNDED PRECEDING), 0)) % 2 = 1 AS merged
        FROM (
          SELECT p.*, m.rank, min(m.rank) OVER (PARTITION BY p.word) AS low
          FROM (SELECT turn, word, pos, token, lead(token) OVER w AS following,
                       row_number() OVER w AS pos_in_word
                FROM step WINDOW w AS (PARTITION BY word ORDER BY pos)) p
          LEFT JOIN merges m ON m.first = p.token AND m.second = p.following)
        WHERE low IS NOT NULL
        WINDOW w AS (PARTITION BY word ORDER BY pos))
      WINDOW w AS (PARTITION BY word ORDER BY pos))
    WHERE NOT absorbed
)
SELECT word, token FROM (SELECT *, max(turn) OVER (PARTITION BY word) AS last FROM step)
WHERE turn = last ORDER BY word, pos
"""

DECODE_IN_ORDER = "SELECT piece FROM tokens JOIN vocabulary USING (token) ORDER BY pos"


class Codec:
    """The vocabulary of a rank file in a DuckDB connection of this process."""

    def __init__(self, rank_file: str):
        import duckdb
        import regex

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}")
                                   .replace(r"\s", f"[{WHITE_SPACE}]")
                                   .replace(r"\S", f"[^{WHITE_SPACE}]"))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._store("merges", first=[m[0] for m in merges], second=[m[1] for m in merges],
                    rank=[m[2] for m in merges])
        self._store("vocabulary", token=list(ranks.values()), piece=list(ranks))
        self.memory = WordMemory(self._encode_units, self._encode_texts)

    def _store(self, name: str, **columns) -> None:
        self.db.register("new_rows", pa.table({k: pa.array(v, pa.int32() if k != "piece" else pa.binary())
                                               for k, v in columns.items()}))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM new_rows")
        self.db.unregister("new_rows")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        raw = [w.encode() for w in words]
        long = np.fromiter(map(len, raw), np.int64, len(raw)) > LONG_WORD
        places = np.argsort(long, kind="stable")  # the long words come last
        some = [self._merge(MERGE_UNTIL_FIXPOINT, [raw[i] for i in np.flatnonzero(~long).tolist()]),
                self._merge(MERGE_RUNS_UNTIL_FIXPOINT, [raw[i] for i in np.flatnonzero(long).tolist()])]
        ids, sizes = (np.concatenate([part[k] for part in some]) for k in (0, 1))
        order = np.argsort(places)
        return (gathered(ids, sizes, order) if long.any() else ids), sizes[order]

    def _merge(self, query: str, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for some in portions(raw, BYTES_PER_QUERY):
            lengths = np.fromiter(map(len, some), np.int64, len(some))
            word = np.repeat(np.arange(len(some), dtype=np.int32), lengths)
            token = self.single[np.frombuffer(b"".join(some), np.uint8)]
            self.db.register("bytes_of_words", pa.table({
                "word": word, "pos": np.arange(len(word), dtype=np.int32), "token": token,
                "following": np.where(np.append(word[1:] == word[:-1], False),
                                      np.roll(token, -1), -1)}))
            found = self.db.execute(query).fetchnumpy()
            sizes.append(np.bincount(found["word"], minlength=len(some)))
            ids.append(np.asarray(found["token"]).astype("<u4"))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that may repeat, each encoded once."""
        fresh = dict(zip(dict.fromkeys(pieces), count()))
        ids, sizes = self._encode_words(list(fresh))
        numbers = np.fromiter(map(fresh.__getitem__, pieces), np.int64, len(pieces))
        return gathered(ids, sizes, numbers), sizes[numbers]

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        cut = [self.split.findall(t) for t in texts]
        ids, sizes = self._encode_pieces(list(chain.from_iterable(cut)))
        return _slices(ids.tobytes(), 4 * np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, cut)])])

    def _encode_units(self, units: list[str]) -> list[bytes]:
        # White space is found at the start of a unit alone, so they are split as one text.
        pieces = self.split.findall("".join([u if u[0] == "\n" else " " + u for u in units]))
        ids, sizes = self._encode_pieces(pieces)
        first = np.flatnonzero(np.fromiter((p[0] in " \n" for p in pieces), bool, len(pieces)))
        return _slices(ids.tobytes(), 4 * np.append(0, np.cumsum(sizes))[np.append(first, len(pieces))])

    def encode(self, texts) -> list[bytes]:
        return self.memory.ids(texts)

    def decode(self, values) -> list[bytes]:
        """The bytes of each value's ids."""
        return [text for some in portions([v or b"" for v in values], 4 * TOKENS_PER_QUERY)
                for text in self._decode(some)]

    def _decode(self, values: list[bytes]) -> list[bytes]:
        token = np.frombuffer(b"".join(values), "<u4").astype(np.int32)
        self.db.register("tokens", pa.table({"pos": np.arange(len(token), dtype=np.int32), "token": token}))
        pieces = self.db.sql(DECODE_IN_ORDER).to_arrow_table()["piece"].combine_chunks()
        ends = pa.array(np.cumsum([0, *map(len, values)]) // 4, pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, pieces), b"").to_pylist()


def _slices(line: bytes, ends: np.ndarray) -> list[bytes]:
    ends = ends.tolist()
    return list(map(line.__getitem__, map(slice, ends, ends[1:])))


@cache
def codec(rank_file: str) -> Codec:
    return Codec(rank_file)


def encode(text: Column, rank_file: str) -> Column:
    """The token ids of ``text`` as little-endian unsigned 32-bit integers in a row.
    Null and empty texts give no ids."""
    @F.pandas_udf("binary")
    def run(values: pd.Series) -> pd.Series:
        return pd.Series(codec(rank_file).encode(values), dtype=object)
    return run(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that the ids written by :func:`encode` stand for; null gives none."""
    @F.pandas_udf("binary")
    def run(values: pd.Series) -> pd.Series:
        return pd.Series(codec(rank_file).decode(values), dtype=object)
    return run(ids)


def document_tokens(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
