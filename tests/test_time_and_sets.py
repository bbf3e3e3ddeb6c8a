"""As-of joins, sessions, shared neighbours and the jobs on them, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablecheck import data_root, duck_over
from lumenlog.functions.parsing import access_time, seconds19
from lumenlog.operators.latest import join_latest
from lumenlog.operators.sessions import gap_sessions
from lumenlog.operators.shared import shared_centres
from lumenlog.plans import audiences
from lumenlog.plans.attribution import CLICK_ATTRIBUTION_SQL, click_attribution
from lumenlog.plans.graphs import friend_recommendations
from lumenlog.plans.identity import identities
from lumenlog.plans.recharge import recharge_reconciliation
from lumenlog.session import materialize
from lumenlog.sources.tables import read_table


@pytest.mark.parametrize("span", [600, 7, 1])
def test_latest_row_matches_a_scan(spark, span):
    draw = random.Random(1)
    # Made up: one busy key, ties in time, missing keys and times.
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), draw.choice([None, *range(60)])) for i in range(300)]
    others = [(i, draw.choice(["a", "a", "b", None]), draw.choice([None, *range(5, 60)]), i % 7) for i in range(60)]
    found = join_latest(spark.createDataFrame(rows, "n long, k string, t long"),
                        spark.createDataFrame(others, "m long, k string, t long, size long"), ["k"], "t", "m", span_seconds=span)
    got = {r["n"]: r["latest"] and (r["latest"]["t"], r["latest"]["m"], r["latest"]["size"]) for r in found.collect()}
    for n, k, t in rows:
        fit = [(-s, m, size) for m, key, s, size in others if None not in (k, t, s) and key == k and s <= t]
        best = min(fit, default=None)
        assert got[n] == (best and (-best[0], *best[1:]))


def test_sessions_match_a_scan(spark):
    draw = random.Random(2)
    base = dt.datetime(2026, 3, 1)
    events = [(draw.choice(["a", "b", None]), base + dt.timedelta(seconds=draw.choice([600 * i for i in range(200)] + [draw.randrange(90_000)])),
               draw.randrange(9), draw.choice("xyz")) for _ in range(220)]
    frame = spark.createDataFrame([*events, ("a", None, 1, "x")], "k string, at timestamp, size long, page string")
    got = {tuple(r) for r in gap_sessions(frame, ["k"], "at", 1800, ["size"], "page").collect()}
    expected = set()
    for key in {e[0] for e in events}:
        own, runs = sorted(e[1:] for e in events if e[0] == key), []
        for event in own:
            if not runs or (event[0] - runs[-1][-1][0]).total_seconds() > 1800:
                runs.append([])
            runs[-1].append(event)
        expected |= {(key, r[0][0], r[-1][0], len(r), sum(e[1] for e in r), min((e[0], e[2]) for e in r)[1]) for r in runs}
    assert got == expected


@pytest.mark.parametrize("block", [2_000, 3])
def test_shared_centres_match_all_pairs(spark, block):
    draw = random.Random(3)
    links = [(0, m) for m in range(40)] + [(draw.randrange(1, 30), draw.randrange(40)) for _ in range(150)] + [(None, 1), (2, None)]
    got = {(r["a"], r["b"]): r["shared"] for r in
           shared_centres(spark.createDataFrame(links, "c long, m long"), "c", "m", block).collect()}
    near = {m: {c for c, other in links if other == m and c is not None} for m in range(40)}
    assert got == {(a, b): len(near[a] & near[b]) for a, b in itertools.combinations(range(40), 2) if near[a] & near[b]}


def test_recommended_friends_are_strangers_with_common_friends(spark, monkeypatch):
    monkeypatch.setattr("lumenlog.plans.graphs.HOT_ROWS", 4)
    draw = random.Random(4)
    edges = [(0, i) for i in range(1, 15)] + [(draw.randrange(30), draw.randrange(30)) for _ in range(40)]
    people = [i for i in range(30) if i % 4]
    found = friend_recommendations(spark.createDataFrame([(i,) for i in people] * 2, "id long"), spark.createDataFrame(edges, "src long, dst long"))
    friends = {i: {b for a, b in edges if a == i != b} | {a for a, b in edges if b == i != a} for i in range(30)}
    expected = []
    for i in people:
        fit = sorted((-len(friends[i] & friends[j]), j) for j in people if j != i and j not in friends[i] and friends[i] & friends[j])
        expected += [(i, j, -n, place) for place, (n, j) in enumerate(fit, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_times_are_read_strictly(spark):
    access = {"07/Mar/2026:16:05:49 -0800": 1772928349, "08/Mar/2026:00:05:49 +0000": 1772928349, "7/Mar/2026:16:05:49 -0800": None,
              "31/Feb/2026:00:00:00 +0000": None, "07/mar/2026:16:05:49 -0800": None, "07/Mar/2026:24:05:49 +0000": None,
              "07/Mar/2026:16:05:60 +0000": None, "07/Mar/2026:16:05:49 -0800\n": None, None: None}
    stored = {"2026-03-08 00:05:49": 1772928349, "2026-03-08 00:05": None, "2026-02-30 00:00:00": None, "": None, "2026-03-08 00:05:49 ": None}
    for texts, parse in ((access, lambda c: F.unix_seconds(access_time(c))), (stored, seconds19)):
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse("t").alias("s")).collect()
        assert {r["t"]: r["s"] for r in rows} == texts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_attributed_clicks_match_reference_sql(spark, name, monkeypatch):
    monkeypatch.setattr("lumenlog.plans.attribution.HOT_ROWS", 20)
    folder = os.path.join(data_root(), name)
    # The small tables have too many advertisers for a match, so these are made a few.
    con = duck_over(folder)
    con.execute("CREATE TABLE few AS SELECT * REPLACE (advertisersid % 4 AS advertisersid) FROM ad_log")
    con.execute("CREATE OR REPLACE VIEW ad_log AS FROM few")
    ads = read_table(spark, folder, "ad_log").withColumn("advertisersid", F.col("advertisersid") % 4)
    people = materialize(identities(spark, folder))
    con.register("people", people.toPandas())
    found = [tuple(r) for r in click_attribution(ads, people).collect()]
    assert any(r[3] for r in found) and sorted(found, key=repr) == sorted(con.execute(CLICK_ATTRIBUTION_SQL).fetchall(), key=repr)


def test_lookalikes_of_few_profiles(spark, monkeypatch):
    monkeypatch.setattr(audiences, "HOT_ROWS", 2)
    profiles = spark.createDataFrame([("a", "x", 3), ("a", "y", 4), ("b", "x", 10), ("c", "z", 1), ("d", "y", 2)], "uid string, tag string, weight long")
    clickers = spark.createDataFrame([(7, "a"), (7, "gone"), (3, "b"), (9, "c"), (9, "a")], "advertisersid int, uid string")
    got = {r["uid"]: (r["advertisersid"], round(r["similarity"], 9)) for r in audiences.lookalikes(profiles, clickers).collect()}
    assert got == {"b": (7, 0.6), "c": (7, 0.0), "d": (7, 0.8)}
    assert audiences.lookalikes(profiles, clickers.limit(0)).isEmpty()


def test_later_deliveries_settle_an_order(spark):
    rows = [("1", "d1", 1, 0, 5, 1, "0.10"), ("1", "d1", 2, 0, 1, 1, "0.20"), ("1", "d1", 2, 0, 0, 1, "7"), ("2", "d1", 1, 0, 9, 0, "0"), ("3", "d2", 1, 1, 1, 1, "5")]
    base = spark.createDataFrame(rows, "request_id string, day string, kafka_ts int, kafka_partition int, kafka_offset long, success long, money string") \
        .withColumn("money", F.col("money").cast("decimal(38,6)"))
    assert sorted(map(tuple, recharge_reconciliation(base).collect())) == [("d1", 4, 2, 1, 0.2, 7.1), ("d2", 1, 1, 1, 5.0, 0.0)]


def test_dropped_requests_are_counted(spark):
    from lumenlog.plans.weblogs import web_sessions
    seen = Observation("requests")
    rows = [("1.1.1.1", "-", "07/Mar/2026:16:05:49 -0800", 5, "/a"), ("1.1.1.1", "-", "07/Mrz/2026:16:05:49 -0800", 5, "/b")]
    frame = spark.createDataFrame(rows, "ip_address string, user_id string, server_time string, content_size long, endpoint string")
    assert web_sessions(frame, report=seen).count() == 1 and seen.get["invalid_time"] == 1
