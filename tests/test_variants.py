"""Options of the word counts, the media report and the message reader."""

from __future__ import annotations
from lumenlog.plans.words import ranked_words, word_count


def test_comma_separated_words_by_rising_count(spark):
    lines = spark.createDataFrame([("a,b,,",), ("b c,a",), (",,",), ("a",)], "line string")
    got = ranked_words(word_count(lines, sep=","), "rising count").orderBy("pos").collect()
    assert [(r.word, r.n, r.pos) for r in got] == [("b", 1, 1), ("b c", 1, 2), ("a", 3, 3)]
