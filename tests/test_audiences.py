"""What sets an advertiser's clickers apart, where one ID stands for many devices."""

from __future__ import annotations

from lumenlog.plans.audiences import audience_insights


def test_tags_of_a_shared_id_are_counted_in_blocks(spark):
    # Made up: user u0 clicked every advertiser and has every tag.
    tags = {f"u{u}": {f"t{t}" for t in range(40) if t % (u + 1) == 0} for u in range(6)}
    clicked = {a: {"u0"} | {f"u{u}" for u in range(6) if (a + u) % 3 == 0} | {"untagged"} for a in range(1, 12)}
    profiles = spark.createDataFrame([(u, t) for u, own in tags.items() for t in own], "uid string, tag string")
    clickers = spark.createDataFrame([(a, u) for a, users in clicked.items() for u in users], "advertisersid int, uid string")
    want = {}
    for a, users in clicked.items():
        for tag in tags["u0"]:
            have, all_have = sum(tag in tags.get(u, ()) for u in users), sum(tag in own for own in tags.values())
            want[a, tag] = (len(users), have, all_have, round(have / len(users) / (all_have / len(tags)), 9))
    for block_pairs in (7, 1_000_000):
        found = audience_insights(profiles, clickers, block_pairs=block_pairs).collect()
        assert len(found) == len(want)
        assert {(r[0], r[1]): (r[2], r[3], r[4], round(r[5], 9)) for r in found} == want
