"""Jobs whose result no single SQL statement states, checked on the small and
odd tables against brute force in plain Python: identity resolution (union-find
over the IDs of each request), person profiles (per-ID profiles credited to the
person) and geohash cells (bisection)."""

from __future__ import annotations

import os

import pytest

from tablecheck import data_root, duck_over
from lumenlog.plans import geo, identity, profiles
from test_operators import brute_components, brute_geohash

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _persons(folder):
    con = duck_over(folder)
    edges, nodes = [], set()
    for (uids,) in con.execute(f"SELECT uids FROM ({profiles.ALL_USER_IDS_SQL})").fetchall():
        uids = list(uids or [])
        nodes.update(uids)
        edges += [(uids[0], u) for u in uids[1:]]
    return brute_components(edges, nodes), con


def test_resolve_identities(spark, folder):
    want, _ = _persons(folder)
    got = {r.uid: r.person for r in identity.identities(spark, folder).collect()}
    assert got == want


def test_unified_profiles(spark, folder):
    person, con = _persons(folder)
    want = {}
    for uid, tag, weight in con.execute(profiles.USER_PROFILES_SQL).fetchall():
        key = (person[uid], tag)
        want[key] = want.get(key, 0) + weight
    for uid, p in person.items():
        want[(p, uid)] = want.get((p, uid), 0)
    got = {(r.person, r.tag): r.weight
           for r in identity.person_profiles(spark, folder).collect()}
    assert got == want


def test_geohash_cells(spark, folder):
    got = geo.cells(spark, folder).collect()
    con = duck_over(folder)
    points = con.execute(geo.GEO_DISTINCT_POINTS_SQL).fetchall()
    assert sorted((r.long, r.lat) for r in got) == sorted(points)
    for r in got:
        assert r.geohash == brute_geohash(float(r.long), float(r.lat), 8)


def _reply_label(status, body):
    import json
    if status != 200 or body is None:
        return None
    prefix = "renderReverse&&renderReverse("
    if body.startswith(prefix):
        body = body[len(prefix):]
        if body.endswith(")"):
            body = body[:-1]
    try:
        j = json.loads(body)
    except ValueError:
        return None
    if not isinstance(j, dict) or j.get("status") != 0:
        return None
    result = j.get("result") or {}
    business = result.get("business")
    if business:
        return business.replace(",", ";")
    tags = {p.get("tag") for p in (result.get("pois") or []) if isinstance(p, dict)}
    label = ";".join(sorted(t for t in tags if t))
    return label or None


def test_business_areas(spark, folder):
    con = duck_over(folder)
    points = con.execute(geo.GEO_DISTINCT_POINTS_SQL).fetchall()
    labels = {}
    for lng, lat, status, body in con.execute(
            "SELECT lng, lat, http_status, body FROM geo_responses").fetchall():
        label = _reply_label(status, body)
        if label is not None:
            labels.setdefault((lng, lat), []).append(label)
    best = {}
    for lon, lat in points:
        if (lon, lat) not in labels:
            continue
        cell = brute_geohash(float(lon), float(lat), 8)
        cand = (float(lon), float(lat), min(labels[(lon, lat)]))
        if cell not in best or cand < best[cell]:
            best[cell] = cand
    want = {cell: c[2] for cell, c in best.items()}
    got = {r.geohash: r.business for r in geo.cell_business(spark, folder).collect()}
    assert got == want
