"""Movie recommendations and click chances: what any good model must keep."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Observation
from lumenlog.plans.clicks import CONTEXT, click_prediction

RATING = "user_id long, movie_id long, rating int"


def _ads(spark, rows):
    """Ad rows of (sessionid, mode, date, advertiser); the other context is the same for all."""
    names = ["sessionid", "requestmode", "requestdate", "advertisersid", "iseffective", *CONTEXT[1:]]
    return spark.createDataFrame([(*r, 1, *[None] * 3, *["x"] * (len(CONTEXT) - 4)) for r in rows],
                                 ", ".join(f"{n} {'int' if n in ('requestmode', 'advertisersid', 'iseffective') else 'string'}" for n in names))


def test_click_chances_are_calibrated(spark):
    draw = random.Random(6)
    rows = []
    for i in range(3000):
        advertiser = draw.randrange(1, 6)
        mode = 3 if draw.random() < advertiser / 10 else 2
        rows.append((f"s{i}", mode, draw.choice(["2026-03-01 10:00:00", "2026-03-02 11:30:00", "2026-03-03 09:00:00", "", "bad"]), advertiser))
    seen = Observation("model")
    found = click_prediction(_ads(spark, rows), seen).collect()
    assert len(found) == len(rows) and sum(r["held_out"] for r in found) == sum(r[2].startswith("2026-03-03") for r in rows)
    train = [r for r in found if not r["held_out"]]
    share = sum(r["clicked"] for r in train) / len(train)
    assert abs(sum(r["probability"] for r in train) / len(train) / share - 1) < 0.02

    def loss(rows, chance):
        return -sum(math.log(chance(r) if r["clicked"] else 1 - chance(r)) for r in rows) / len(rows)
    assert loss(train, lambda r: r["probability"]) < 0.97 * loss(train, lambda r: share)
    assert abs(seen.get["held_out_log_loss"] - loss([r for r in found if r["held_out"]], lambda r: r["probability"])) < 1e-6


def test_click_chances_without_two_labels(spark):
    shows = [("a", 2, "2026-03-01 10:00:00", 1), ("b", 2, "2026-03-02 10:00:00", 1), ("c", 3, "2026-03-02 10:00:00", 1)]
    assert {r["probability"] for r in click_prediction(_ads(spark, shows)).collect()} == {0.0}
    assert {r["probability"] for r in click_prediction(_ads(spark, shows[1:])).collect()} == {None}
    assert click_prediction(_ads(spark, shows).limit(0)).isEmpty()
