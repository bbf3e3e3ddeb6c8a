"""Repeated passages of lines, against a scan of all windows."""

from __future__ import annotations

import random

from lumenlog.llm.lines import remove_repeated_lines


def scan(docs):
    """The texts left when each window of three lines stays at its first place only."""
    first, out = {}, {}
    for doc, text in sorted(docs):
        lines, cut = text.split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(line.strip(" ") for line in lines[at:at + 3])
            if any(window):
                home, place = first.setdefault(window, (doc, at))
                if (home, place) != (doc, at):
                    cut.update(range(max(at, place + 3) if home == doc else at, at + 3))
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in cut)
    return out


def test_equals_a_scan_of_all_windows(spark):
    draw = random.Random(3)
    docs = [(i, "\n".join(draw.choice(["a", "b", " a", "", "c"]) for _ in range(draw.randrange(12)))) for i in range(60)]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == scan(docs)


def test_first_place_of_a_run_of_equal_lines_stays(spark):
    docs = [(1, "a\na\na\na\na\nb"), (2, "x\na\na\na\ny"), (3, None), (4, "")]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["text"], r["n_removed_lines"]) for r in found.collect()) == \
        [(1, "a\na\na\nb", 2), (2, "x\ny", 3), (3, None, 0), (4, "", 0)]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
