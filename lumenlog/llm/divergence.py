"""Rule-based quality filter: does a text look like its language?

Two histograms of each document, its character classes and its common function words,
are compared with those of all documents in the same language by Jensen-Shannon distance
(0 same, 1 disjoint).  Texts too short for a fair histogram are not judged by it.  Simple
counts (words, symbols, repeated lines and word windows) come first.  DataFrame
expressions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

#: Frequent function words of the languages that can be judged.
COMMON_WORDS = {
    "en": "the of and to a in is it that for on are as with be was by this an at from or",
    "de": "der die das und in zu den mit von ist des ein eine nicht auf für im dem sich auch",
    "fr": "le la les de des et en un une du que qui dans par pour sur au est plus avec",
    "es": "el la los las de que y en un una por con para se del al no es su lo",
}
#: Character classes as the complement patterns that leave a class alone.
CLASSES = {
    "upper": r"[^\p{Lu}]+", "letter": r"[^\p{L}]+", "digit": r"[^\p{N}]+", "space": r"[^\s]+",
    "stop": r"[^.,;:!?'\"()-]+", "symbol": r"[\p{L}\p{N}\s.,;:!?'\"()-]+",
}
MIN_WORDS, MAX_REPEATED = 20, 0.3
REPEAT_WINDOW = 8
#: Minimum lengths for a verdict by each histogram, and the largest distance that passes.
MIN_CHARS, MAX_CLASS_DISTANCE = 200, 0.25
MIN_HISTOGRAM_WORDS, MAX_WORD_DISTANCE = 60, 0.85
#: With this many documents a language has a word limit of its own: so many spreads above
#: its median distance.  Copies can narrow the spread, so it counts as this much at least.
MIN_DOCUMENTS, SPREADS, MIN_SPREAD = 30, 4, 0.05

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, though ``body`` names it often."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the list holds twice or more."""
    def window(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]))

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda p, i: F.least(
            F.coalesce(F.get(starts, i + 1) - p, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(step, F.lit(0), lambda total, n: total + n)

    def places(found: Column) -> Column:
        """Starts of the windows whose hash has an equal neighbour once sorted."""
        equal = F.transform(found, lambda x, i: F.when(
            (F.get(found, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(found, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])),
            x["i"]))
        return _let(F.sort_array(F.filter(equal, lambda x: x.isNotNull())), covered)

    def count(windows: Column) -> Column:
        marked = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0) \
            .otherwise(_let(F.sort_array(marked), places))

    return F.when(F.size(words) < REPEAT_WINDOW, 0).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(window(h), count)))


def _histogram(words: Column) -> Column:
    """``(word, n)`` for each common word of any language in the list."""
    known = sorted({w for own in COMMON_WORDS.values() for w in own.split()})
    common = F.filter(words, lambda w: w.isin(known))
    return _let(common, lambda own: F.transform(F.array_distinct(own), lambda w: F.struct(
        w.alias("word"), (F.size(own) - F.size(F.array_remove(own, w))).alias("n"))))


def text_measures(docs: DataFrame) -> DataFrame:
    """The counts and histograms of each row's text, beside doc_id and lang."""
    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("long")

    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                        lambda x: F.xxhash64(x))
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")
    text = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    return text.select(
        "doc_id", "lang",
        _let(F.array_remove(F.split("text", _SPACE), ""), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("of_words"),
        left(_SPACE).alias("word_chars"), left(r"[^#*$%&|<>]+").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.struct(*[left(p).alias(c) for c, p in CLASSES.items()]).alias("classes"),
        _histogram(F.split(plain, " ")).alias("common"))


def _class_counts(classes: str) -> list[Column]:
    """Separate classes: letters counted with capitals lose them."""
    c = {name: F.col(f"{classes}.{name}").cast("double") for name in CLASSES}
    return [c["upper"], c["letter"] - c["upper"], *[c[x] for x in CLASSES if x not in ("upper", "letter")]]


def _half(p: Column, q: Column) -> Column:
    """One side's share of the Jensen-Shannon divergence at one histogram place, in bits."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)


def jensen_shannon(p: list[Column], q: list[Column]) -> Column:
    """Distance between two histograms given as shares, place by place."""
    terms = [_half(a, b) + _half(b, a) for a, b in zip(p, q, strict=True)]
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]), F.lit(0.0)))


def language_references(measures: DataFrame) -> DataFrame:
    """Per language: the shares of its character classes and of its common words."""
    judged = measures.where(F.col("lang").isin(list(COMMON_WORDS)))
    counts = _class_counts("classes")
    total = sum(counts[1:], counts[0])
    classes = judged.groupBy("lang").agg(
        F.array(*[F.sum(c) / F.sum(total) for c in counts]).alias("class_share"))
    words = judged.select("lang", F.explode("common").alias("w")).groupBy("lang", "w.word") \
        .agg(F.sum("w.n").alias("n"))
    shares = words.groupBy("lang").agg(F.sum("n").alias("all"), F.map_from_entries(
        F.collect_list(F.struct("word", "n"))).alias("by_word"))
    return classes.join(shares, "lang", "left").select(
        "lang", "class_share", F.transform_values("by_word", lambda _, n: n / F.col("all")).alias("word_share"))


def word_limits(judged: DataFrame) -> DataFrame:
    """``(lang, word_limit)``: the largest word distance that passes in each language.

    The spread is taken from the median down to the lower quartile, where bad texts, which
    lie far out, hardly count."""
    lower, middle = (F.get("quartiles", F.lit(i)) for i in (0, 1))
    own = middle + SPREADS * F.greatest(middle - lower, F.lit(MIN_SPREAD))
    return judged.where(~F.col("base_failed") & F.col("word_distance").isNotNull()).groupBy("lang") \
        .agg(F.count("lang").alias("n"), F.percentile_approx("word_distance", [0.25, 0.5]).alias("quartiles")) \
        .select("lang", F.when(F.col("n") >= MIN_DOCUMENTS, F.least(own, F.lit(MAX_WORD_DISTANCE)))
                .otherwise(MAX_WORD_DISTANCE).alias("word_limit"))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for each row of ``docs`` (doc_id, text, lang).

    A document fails the base rules with fewer than 20 words or with over 30 % of them
    repeated.  Of the rest, those far from their language are dropped.  Null text counts
    as empty.  A null or unknown language, and a text under the minimum lengths, is
    judged by the base rules alone.  Repeated rows stay; other columns are ignored."""
    measures = materialize(text_measures(docs))
    # One row for each language that COMMON_WORDS lists, so its size is bounded.
    joined = measures.join(F.broadcast(language_references(measures)), "lang", "left")
    counts = _class_counts("classes")
    chars = sum(counts[1:], counts[0])
    class_distance = F.when(chars >= MIN_CHARS, jensen_shannon(
        [c / chars for c in counts], [F.get("class_share", F.lit(i)) for i in range(len(counts))]))
    found = F.aggregate("common", F.lit(0), lambda n, w: n + w["n"])
    # Words that the document lacks add half their share in the language.
    both = F.aggregate("common", F.lit(0.5), lambda total, w: _let(
        F.struct((w["n"] / F.col("n_common")).alias("p"),
                 F.coalesce(F.col("word_share")[w["word"]], F.lit(0.0)).alias("q")),
        lambda x: total + _half(x["p"], x["q"]) + _half(x["q"], x["p"]) - x["q"] / 2))
    word_distance = F.when((F.col("n_words") >= MIN_HISTOGRAM_WORDS) & F.col("word_share").isNotNull(),
                           F.when(F.col("n_common") > 0, F.sqrt(F.greatest(both, F.lit(0.0)))).otherwise(1.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) \
        & (F.coalesce("word_distance", F.lit(0.0)) <= F.coalesce("word_limit", F.lit(MAX_WORD_DISTANCE)))
    judged = joined.select("*", "of_words.*", found.alias("n_common")) \
        .withColumn("class_distance", class_distance).withColumn("word_distance", word_distance) \
        .withColumn("base_failed", failed)
    return (judged.join(F.broadcast(word_limits(judged)), "lang", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & near).alias("kept"),
                    "class_distance", "word_distance"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule verdict on every document."""
    return judge(read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]))
