"""Stored stream totals: merged from time to time, right after any replay, and small."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlog.streaming.totals import RunningTotals

SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
SHARES = [[("a", 1), ("b", 2)], [("a", 10), (None, 1)], [], [("c", 5)], [("a", 100), ("b", 1)], [(None, 4)], [("a", 1)]]


def _folder():
    return tempfile.mkdtemp(prefix="lumenlog-totals-test-")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("summed", [True, False])
def test_totals_after_every_batch_and_replay(spark, summed):
    totals, want = RunningTotals(_folder(), SCHEMA, ["word"], summed, merge_every=2), Counter()
    assert _rows(totals.read(spark)) == []
    for batch_id, share in enumerate(SHARES):
        for word, n in share:
            want[word] = want[word] + n if summed else n
        for again in {batch_id, batch_id // 2, 0}:  # the batch itself, then some merged or reused long ago
            totals.write(spark.createDataFrame(SHARES[again], SCHEMA), again)
        assert _rows(totals.read(spark)) == sorted(want.items(), key=repr)
    totals.merge(spark)
    merged, shares = totals._finished(spark)
    assert merged[0] == len(SHARES) - 1 and shares == []
    assert spark.read.parquet(merged[1]).count() == len(want)
    assert len(os.listdir(totals.path)) <= 2 * 2 + 2


def test_reader_that_started_before_a_merge(spark):
    totals = RunningTotals(_folder(), SCHEMA, ["word"], summed=True, merge_every=2)
    for batch_id in range(3):
        totals.write(spark.createDataFrame([("a", 1)], SCHEMA), batch_id)
    reader = totals.read(spark)
    totals.write(spark.createDataFrame([("a", 1)], SCHEMA), 3)
    assert _rows(reader) == [("a", 3)] and _rows(totals.read(spark)) == [("a", 4)]


def test_failed_merge_leaves_the_totals_in_force(spark):
    totals = RunningTotals(_folder(), SCHEMA, ["word"], summed=True, merge_every=2)
    for batch_id in range(3):
        totals.write(spark.createDataFrame([("a", 1)], SCHEMA), batch_id)
    totals.merge(spark)
    newest = os.path.dirname(totals._finished(spark)[0][1].removeprefix("file:"))
    os.remove(f"{newest}/_SUCCESS")  # as if the merge had stopped before its end
    assert _rows(totals.read(spark)) == [("a", 3)]
    totals.merge(spark)
    assert _rows(totals.read(spark)) == [("a", 3)]


def test_stored_batch_is_not_computed_again(spark):
    totals = RunningTotals(_folder(), SCHEMA, ["word"], summed=True)
    totals.write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    again = spark.range(1).select(F.lit("a").alias("word"), F.raise_error(F.lit("computed")).cast("long").alias("n"))
    totals.write(again, 0)
    assert _rows(totals.read(spark)) == [("a", 1)]
