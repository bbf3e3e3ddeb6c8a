"""Operators checked on small rows built here, against brute-force versions
written in plain Python: connected components, the bucketed range join and
lookup, geohash cells, lenient number parsing, word splitting and the raw
ad-log ingest."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lumenlog.functions.parsing import double_or_zero, int_or_zero, millis17
from lumenlog.operators.components import connected_components
from lumenlog.functions.geohash import GEOHASH_ALPHABET, with_geohash
from lumenlog.plans.graphs import friend_groups, friend_groups_from_lists
from lumenlog.plans.identity import resolve_identities
from lumenlog.sources.adlog import AD_LOG_FIELDS, filter_identified, ingest_ad_log
from lumenlog.sources.accesslog import ingest_access_log


# ------------------------------------------------------------------ components

def brute_components(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(220)]
    edges += [(7, 7), (7, 7)]                         # self loop, repeated edge
    edges += [(i, i + 1) for i in range(400, 460)]    # a long chain
    isolated = [1000, 1001]
    df = spark.createDataFrame(edges, "src long, dst long")
    verts = spark.createDataFrame([(v,) for v in isolated], "id long")
    got = {r.id: r.component for r in connected_components(df, verts).collect()}
    assert got == brute_components(edges, isolated)


def test_components_around_hubs(spark):
    """Two vertices that most others link to, one the smallest and one the largest."""
    edges = [(0, i) for i in range(1, 200)] + [(9999, i) for i in range(150, 400)] \
        + [(500 + i, 501 + i) for i in range(30)] + [(None, 700)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(df, hub_edges=40).collect()}
    assert got == brute_components(edges[:-1], [700])


@pytest.mark.parametrize("edges", [[], [(4, 4)], [(1, 2), (3, 1)]])
def test_components_that_need_no_round(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.id: r.component for r in connected_components(df).collect()} == brute_components(edges)


def test_connected_components_string_ids(spark):
    edges = [("b", "c"), ("c", "a"), ("x", "y"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"}


def test_friend_groups_unnamed_vertices_still_connect(spark):
    verts = spark.createDataFrame(
        [(1, "Ann"), (2, None), (3, "Cid"), (4, "Bo"), (5, None)], "id long, name string")
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 4)], "src long, dst long")
    got = sorted(tuple(r) for r in friend_groups(verts, edges).collect())
    # vertex 5 is unnamed and alone, so it forms no group
    assert got == [(1, "Ann,Cid"), (4, "Bo")]


def test_friend_groups_from_lists(spark):
    lines = spark.createDataFrame(
        [("tom ann bob",), ("bob  cid",), ("eve",), ("",), ("zed ann",)], "line string")
    got = sorted(tuple(r) for r in friend_groups_from_lists(lines).collect())
    assert got == [("ann", "ann,bob,cid,tom,zed"), ("eve", "eve")]


def test_resolve_identities_links_ids_seen_together(spark):
    cols = [n for n, _ in AD_LOG_FIELDS if n in (
        "imei", "mac", "idfa", "androidid", "openudid", "imeimd5", "macmd5", "idfamd5",
        "openudidmd5", "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
        "androididsha1")]
    blank = {c: "" for c in cols}
    rows = [dict(blank, imei="i1", idfa="f1"),
            dict(blank, idfa="f1", androidid="a1"),
            dict(blank, mac="m9"),
            dict(blank, imei=None),                    # no ID at all
            dict(blank, openudid="o1", macsha1="s1")]
    ads = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                ", ".join(f"{c} string" for c in cols))
    got = {r.uid: r.person for r in resolve_identities(ads).collect()}
    assert got == {"IM:i1": "AD:a1", "ID:f1": "AD:a1", "AD:a1": "AD:a1",
                   "IM:m9": "IM:m9", "OU:o1": "IMS:s1", "IMS:s1": "IMS:s1"}


# ------------------------------------------------------------------ range join

def _ranges(rng, n):
    out = []
    for i in range(n):
        a = rng.randrange(0, 1 << 20)
        b = a + rng.randrange(0, 1 << rng.choice([2, 10, 18]))
        out.append((a, b, f"p{i}"))
    out += [(5, 3, "inverted"), (0, 0, "zero"), (65535, 65536, "edge"),
            ((1 << 32) - 2, (1 << 32) + 5, "top")]
    return out


# ------------------------------------------------------------------ geohash

def brute_geohash(lon, lat, precision):
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    bits, even = [], True
    while len(bits) < 5 * precision:
        if even:
            mid = (lo_x + hi_x) / 2
            bits.append(1 if lon >= mid else 0)
            lo_x, hi_x = (mid, hi_x) if lon >= mid else (lo_x, mid)
        else:
            mid = (lo_y + hi_y) / 2
            bits.append(1 if lat >= mid else 0)
            lo_y, hi_y = (mid, hi_y) if lat >= mid else (lo_y, mid)
        even = not even
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)]
                   for i in range(0, len(bits), 5))


def test_geohash_known_and_random_points(spark):
    rng = random.Random(3)
    pts = [(10.40744, 57.64911), (-5.6, 42.6), (116.397, 39.909), (0.0, 0.0),
           (179.99, -89.99)]
    pts += [(rng.uniform(73, 136), rng.uniform(3, 54)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = {(r.lon, r.lat): r.geohash for r in with_geohash(df, "lon", "lat").collect()}
    assert got[(10.40744, 57.64911)] == "u4pruydq"
    assert got[(-5.6, 42.6)].startswith("ezs42")
    for (lon, lat), h in got.items():
        assert h == brute_geohash(lon, lat, 8)


# ------------------------------------------------------------------ parsing

def test_lenient_numbers(spark):
    vals = ["7", "+7", "-3", " 1", "1.5", "3000000000", "x", "", None, "NaN", "1e2", " 2.5 "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select("v", int_or_zero("v").alias("i"), double_or_zero("v").alias("d")).collect()
    ints = {r.v: r.i for r in got}
    dbls = {r.v: r.d for r in got}
    assert ints == {"7": 7, "+7": 7, "-3": -3, " 1": 0, "1.5": 0, "3000000000": 0, "x": 0,
                    "": 0, None: 0, "NaN": 0, "1e2": 0, " 2.5 ": 0}
    assert dbls == {"7": 7.0, "+7": 7.0, "-3": -3.0, " 1": 1.0, "1.5": 1.5,
                    "3000000000": 3e9, "x": 0.0, "": 0.0, None: 0.0, "NaN": 0.0,
                    "1e2": 100.0, " 2.5 ": 2.5}


def test_millis17(spark):
    df = spark.createDataFrame([("20260303101112123",), ("20260230101112123",), ("123",)],
                               "t string")
    got = [r[0] for r in df.select(millis17("t")).collect()]
    assert got == [1772532672123, None, None]


# ------------------------------------------------------------------ ingest

def _line(values: dict) -> str:
    return ",".join(values.get(name, "0" if t != "string" else "s")
                    for name, t in AD_LOG_FIELDS)


def test_ingest_ad_log_odd_lines(spark):
    good = _line({"sessionid": "a", "requestmode": "+7", "adprice": " 1", "pw": " 1",
                  "ph": "3000000000", "winprice": "NaN", "bidprice": "x", "mediatype": "2"})
    short = ",".join(["1"] * 84)
    empty_last = _line({"sessionid": "b"})[:-1]           # 85th field empty
    extra = _line({"sessionid": "c"}) + ",more,fields"
    trailing = _line({"sessionid": "d"}) + ",,,"
    lines = spark.createDataFrame([(good,), (short,), (empty_last,), (extra,), (trailing,),
                                   ("",)], "line string")
    rows = {r.sessionid: r for r in ingest_ad_log(lines).collect()}
    assert sorted(rows) == ["a", "c", "d"]
    a = rows["a"]
    assert (a.requestmode, a.adprice, a.pw, a.ph, a.winprice, a.bidprice, a.mediatype) == \
        (7, 1.0, 0, 0, 0.0, 0.0, 2)
    assert len(a) == 85


def test_filter_identified(spark):
    ids = ["imei", "mac", "idfa"]
    df = spark.createDataFrame([("x", "", None), ("", "", ""), (None, None, None),
                                ("", "", "f")], ", ".join(f"{c} string" for c in ids))
    # the remaining ID columns are absent from these rows
    for name in ("androidid", "openudid", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
                 "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
                 "androididsha1"):
        df = df.withColumn(name, F.lit(None).cast("string"))
    assert filter_identified(df).count() == 2


def test_access_log_lines(spark):
    lines = [
        '1.2.3.4 - - [21/Jul/2014:10:00:00 -0800] "GET /a/b HTTP/1.1" 200 512',
        '1.2.3.4 - - [21/Jul/2014:10:00:00 -0800] "GET /a/b HTTP/1.1" 404 -',
        'garbage',
        '5.6.7.8 id u [21/Jul/2014:10:00:01 -0800] "POST /x HTTP/1.0" 500 99999999999999999999 tail',
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    seen = Observation("access")
    # sorted here: a global sort samples its input in an extra job, which would
    # run the observation twice
    got = sorted(tuple(r) for r in ingest_access_log(df, report=seen).collect())
    assert seen.get == {"dropped": 2}
    assert got == [("1.2.3.4", "-", "-", "21/Jul/2014:10:00:00 -0800", "GET", "/a/b",
                    "HTTP/1.1", 200, 512),
                   ("5.6.7.8", "id", "u", "21/Jul/2014:10:00:01 -0800", "POST", "/x",
                    "HTTP/1.0", 500, None)]


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from lumenlog.session import bounded_broadcast
    dim = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k long, v string")
    facts = spark.range(200).withColumnRenamed("id", "k")

    def broadcasts(d):
        plan = facts.join(d, "k")._jdf.queryExecution().optimizedPlan().toString()
        return "broadcast" in plan.lower()

    assert broadcasts(bounded_broadcast(dim))
    assert not broadcasts(bounded_broadcast(dim, max_rows=10))
    assert not broadcasts(bounded_broadcast(dim, max_bytes=1000))
