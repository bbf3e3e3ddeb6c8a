"""Token alignment against spans compared one pair at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from lumenlog.llm.token_links import aligned_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _spans(tokens):
    at, out = 0, []
    for ident, size in tokens:
        out.append((ident, at, at + size))
        at += size
    return out


def _documents(texts):
    """Per text: spans of both tokenizers' tokens, or none where they don't spell the text."""
    a_model, b_model = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a_model.encode_special_tokens = True
    out = []
    for text in texts:
        raw = b" " + (text or "").encode()
        found = a_model.encode(raw.decode(), add_special_tokens=False)
        # Byte-level names have one character for each byte.
        a = _spans([(i, len(a_model.id_to_token(i))) for i in found.ids])
        b_bytes = [(i, b"\0" if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
                   for i in b_model.encode(text or "")]
        b_bytes = [(i, bytes([int(b_model.id_to_piece(i)[1:-1], 16)]) if b_model.is_byte(i) else t) for i, t in b_bytes]
        b = _spans([(i, len(t)) for i, t in b_bytes])
        out.append((a, b) if text and b"".join(t for _, t in b_bytes) == raw else ([], []))
    return out


def _expected(texts):
    spans = _documents(texts)
    links = [[(a, b) for a, p, q in left for b, r, s in right if p < s and r < q] for left, right in spans]
    count = Counter(pair for own in links for pair in set(own))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for (left, right), own in zip(spans, links):
        ends = sorted({q for _, _, q in left} & {s for _, _, s in right})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, _, q in side if start < q <= end) for side in (left, right)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(left), len(right), len(groups), len(own), sum(count[p] == best[p[0]] for p in own),
                    sum(count[p] for p in own), digest))
    return out


def test_alignment_matches_compared_spans(spark):
    draw = random.Random(3)
    # Made-up texts: odd white space, special strings, characters of several bytes, copies.
    letters = "abcdefgh éß漢字🙂 \n"
    texts = [None, "", " ", "a", "a", "<|endoftext|> </s> <s>x", "tab\there\r\n", "ﬁne ½ print", "漢字🙂🙂", "  two  spaces ",
             "▁", "nul\0byte", "unbelievable " * 90, *("".join(draw.choices(letters, k=200)) for _ in range(20))]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, pairs string").repartition(3)
    expected = _expected(texts)
    for max_pairs in (1_000_000, 300):  # one lookup table, and several
        found = {r[0]: tuple(r)[1:] for r in aligned_tokens(docs, A_FILE, B_FILE, max_pairs).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_long_texts_are_walked_in_stretches(spark):
    text = "internationalisation of 12345 wörds\n" * 3000
    row, = aligned_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), A_FILE, B_FILE).collect()
    (left, right), = _documents([text])
    ends = {q for _, _, q in left} & {s for _, _, s in right}
    # Each step of the walk passes one token's end, and both ends at a cut.
    assert (row["n_a"], row["n_b"], row["n_groups"]) == (len(left), len(right), len(ends))
    assert row["n_links"] == len(left) + len(right) - len(ends)


def test_empty_table(spark):
    found = aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE)
    assert found.isEmpty() and found.columns[0] == "doc_id"
