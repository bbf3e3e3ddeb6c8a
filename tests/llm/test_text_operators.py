"""Text operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lumenlog.llm import bpe, divergence, lines, packing, repeats, simhash
from lumenlog.llm.wordpieces import WordMemory, gathered, units

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, spans int"


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgé", k=draw.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    # Made up for the tests: nulls, blanks, odd white space, copies, long and repeated text.
    shared = _prose(1, 120)
    return [None, "", " ", "a", "a", "two  words", " x\t\n y ", "\x1c \x85", "it's we'll 12½ <|endoftext|>",
            shared, shared, _prose(2, 30) + " " + shared, shared + "\n" + _prose(3, 40), _prose(4, 3000),
            "=" * 3000, "la " * 900, _prose(5, 80) + "\n\n" + _prose(5, 80),
            "one\ntwo\nthree\nfour", "zero\none\ntwo\nthree\nfive", "one\ntwo\nthree\nfour\nfive"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, None, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3).cache()


def test_units_join_to_the_text():
    assert units("a b\nc") == ["\na", "b", "\nc"]
    assert all(units(t) is None for t in ("a  b", " a", "a ", "a\n\nb", "a\tb", "a\x1cb "))


def test_bpe_matches_a_reference_encoder_and_decodes_back(docs, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    for row in coded.select("*", bpe.decode(F.col("ids"), path).alias("raw")).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row["raw"]) == text.encode()


def test_packing_covers_every_id_once(docs, texts, spark):
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    found = packing.pack(docs, path).toPandas()
    for p in found.itertuples():
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert (len(part), zlib.crc32(part.tobytes()), len(ids[p.doc_id])) == (p.length, p.ids_crc32, p.doc_tokens)
    assert found["length"].sum() == sum(map(len, ids)) + len(ids[9])  # one row is given twice
    placed = found.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert packing.pack(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_packing_over_several_workers(docs, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_WORKER", 7)
    found = packing.pack(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).toPandas()
    assert found.groupby("sequence_id")["length"].sum().max() <= 1024
    assert not found.duplicated(["sequence_id", "offset"]).any()


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if words else 0


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = [_fingerprint(t or "") for t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(prints))]
    for row in simhash.near_duplicates(docs, 4, 4).collect():
        assert (row["fingerprint"] % 2 ** 64, row["component_id"]) == (prints[row["doc_id"]], group[row["doc_id"]])


@pytest.mark.parametrize("block", [2048, 40])
def test_fingerprint_links_connect_what_all_pairs_do(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(7)
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centres for _ in range(60)}
    values = np.array(sorted(values), np.uint64)
    found = simhash.links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long"), 4)
    pairs = np.array([tuple(r) for r in found.collect()]).view(np.uint64)
    assert (np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= 4).all()

    def groups(links):
        root = {int(v): int(v) for v in values}
        for a, b in links:
            x, y = root[int(a)], root[int(b)]
            root = {k: x if r == y else r for k, r in root.items()} if x != y else root
        return len(set(root.values()))

    every = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (int(a) ^ int(b)).bit_count() <= 4]
    assert groups(pairs) == groups(every)


@pytest.mark.parametrize("bucket_bytes", [1 << 21, 1])
def test_repeats_match_brute_force(docs, texts, bucket_bytes):
    length, rows = 100, [*[(t or "").encode() for t in texts], (texts[9] or "").encode()]
    seen = collections.Counter(r[p:p + length] for r in rows for p in range(len(r) - length + 1))
    keyed = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = {bytes(r["key"]): [tuple(s) for s in r["spans"]] for r in repeats.repeated_spans(keyed, length, bucket_bytes).collect()}
    single = collections.Counter(r[p:p + length] for r in set(rows) for p in range(len(r) - length + 1))
    for raw in set(rows):
        covered = {q for p in range(len(raw) - length + 1) if single[raw[p:p + length]] > 1 for q in range(p, p + length)}
        assert {q for a, b in found.get(hashlib.md5(raw).digest(), []) for q in range(a, b)} == covered
    if bucket_bytes > 1:
        for row in repeats.remove_repeats(docs, length).collect():
            raw = rows[row["doc_id"]]
            gone = {q for p in range(len(raw) - length + 1) if seen[raw[p:p + length]] > 1 for q in range(p, p + length)}
            assert bytes(row["kept"]) == bytes(b for q, b in enumerate(raw) if q not in gone)


def test_cut_texts_keep_whole_characters(spark):
    df = spark.createDataFrame([("aéb", [(2, 3)]), ("aéb", [])], "text string, spans array<struct<start long, stop long>>")
    assert [r[0] for r in df.select(repeats.text_between(F.col("text"), F.col("spans"))).collect()] == ["ab", "aéb"]


def test_repeated_lines_go_from_later_places(docs, texts):
    found = {r["doc_id"]: r for r in lines.remove_repeated_lines(docs).collect()}
    assert found[17]["text"] == texts[17] and found[18]["text"] == "zero\nfive" and found[19]["text"] == "five"
    assert found[0]["text"] is None and found[0]["n_lines"] == 0 and found[1]["text"] == ""
    assert found[5]["key"] == "k"


def test_rule_counts_match_plain_python(docs, texts, spark):
    for row in divergence.judge(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        eights = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {p for i in range(len(words) - 7) if eights[tuple(words[i:i + 8])] > 1 for p in range(i, i + 8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(again))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert divergence.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_jensen_shannon_distance_is_0_for_equal_and_1_for_disjoint(spark):
    half, none = F.lit(0.5), F.lit(0.0)
    row = spark.range(1).select(divergence.jensen_shannon([half, half], [half, half]).alias("same"),
                                divergence.jensen_shannon([F.lit(1.0), none], [none, F.lit(1.0)]).alias("apart")).first()
    assert row["same"] == 0 and row["apart"] == 1


def test_menus_are_farther_from_their_language_than_prose(spark):
    # Made up for the test: prose-like texts, and menus that hold few of the common words.
    common, draw = divergence.COMMON_WORDS["en"].split(), random.Random(3)
    prose = [" ".join(draw.choice(common) if draw.random() < 0.5 else _prose(draw.random(), 1) for _ in range(300))
             for _ in range(60)]
    menus = [" ".join(draw.choice(common[:8]) if draw.random() < 0.3 else _prose(draw.random(), 1) for _ in range(300))
             for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + menus)], "doc_id long, text string, lang string")
    for row in divergence.judge(docs).collect():
        assert row["word_distance"] < 0.85 and row["class_distance"] < 0.25
        assert row["kept"] == (row["doc_id"] < 60)


def test_pipeline_cuts_repeated_passages_of_over_fifty_words(spark):
    def words(seed: int, n: int) -> str:
        return " ".join("".join(random.Random(seed * 1000 + i).choices("abcdefgh", k=4)) for i in range(n))

    long, short = words(1, 51), words(2, 50)
    texts = [f"{words(10 + i, 30)} {p} {words(20 + i, 30)}" for i, p in enumerate([long, long, short, short])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_strings(spark, docs, "").collect()}
    assert all(long not in found[i] and len(found[i].split()) <= 60 for i in (0, 1))
    assert [found[2], found[3]] == texts[2:]


def test_word_memory_stays_within_its_limit():
    asked = []

    def coded(units):
        asked.extend(units)
        return [(b"   0" if u[0] == "\n" else b"") + b"%4d" % len(u.strip()) for u in units]

    memory = WordMemory(coded, coded, limit=4)
    for text, ids in [("a bb ccc", b"   1   2   3"), ("a bb dddd eeeee", b"   1   2   4   5"),
                      ("a dddd bb", b"   1   4   2"), ("eeeee dddd", b"   5   4"), (None, b"")]:
        assert memory.ids([text]) == [ids]
        assert len(memory.known) <= 4
    assert collections.Counter(asked) == {"\na": 1, "bb": 1, "ccc": 1, "dddd": 2, "eeeee": 1, "\neeeee": 1}


def test_ids_of_words_are_put_in_a_row():
    ids, sizes = np.array([7, 8, 9, 5], "<u4"), np.array([2, 0, 1, 1])
    assert gathered(ids, sizes, np.array([3, 0, 1, 0, 2])).tolist() == [5, 7, 8, 7, 8, 9]
    assert gathered(ids, sizes, np.array([], int)).tolist() == []


def test_long_words_keep_their_place_among_short_ones():
    ranks = bpe.codec(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    texts = ["ab " + "long" * 20 + " cd", "", "x\n" + "y" * 60 + ", x", "two  spaces " + "z" * 50 + " end "]
    alone = [b"".join(ranks.encode([w])[0] for w in ranks.split.findall(t)) for t in texts]
    assert ranks.encode(texts) == alone
    assert ranks.decode(alone) == [t.encode() for t in texts]
