"""The corpus pipeline, stage by stage and as a whole, over made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_lines int, spans string"


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", -1, 77, "own") for i, t in rows], SCHEMA)


def _texts(found):
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = found.collect()
    assert all((r["lang"], r["n_lines"], r["spans"]) == ("en", 77, "own") for r in rows)
    return sorted((r["doc_id"], r["text"]) for r in rows)


def test_one_document_of_each_group_stays_though_ids_repeat(spark):
    a, b, c = (_prose(i, 60) for i in range(3))
    found = pipeline.drop_near_duplicates(spark, _docs(spark, [(1, a), (5, a), (5, b), (9, b), (7, c), (7, c)]), "")
    assert _texts(found) == [(1, a), (5, b), (7, c)]


def test_repeated_lines_go_and_columns_stay(spark):
    passage, rest = "\n".join(_prose(i, 8) for i in range(4)), _prose(9, 30)
    found = pipeline.drop_repeated_lines(spark, _docs(spark, [(1, passage), (2, f"{rest}\n{passage}"), (3, passage), (4, rest)]), "")
    assert _texts(found) == [(1, passage), (2, rest), (4, rest)]


def test_only_long_repeated_passages_go(spark):
    long, short = _prose(1, 70), _prose(2, 20)
    rows = [(i, f"{_prose(10 + i, 40)} {passage} {_prose(20 + i, 40)}") for i, passage in enumerate((long, long, short, short))]
    found = dict(_texts(pipeline.drop_repeated_strings(spark, _docs(spark, rows), "")))
    assert all(long[10:-10] not in found[i] and _prose(10 + i, 40) in found[i] for i in (0, 1))
    assert all(short in found[i] for i in (2, 3))


def test_all_stages_run_over_stored_tables(spark, tmp_path):
    rows = [(i, _prose(i, 80) + (" filth scum" * 5 if i % 4 == 0 else "")) for i in range(120)] + [(500, None), (501, ""), (502, _prose(1, 80))]
    _docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in packed}
    assert kept >= {i for i in range(120) if i % 4} and 502 not in kept and not kept & {i for i in range(120) if i % 4 == 0}
    assert all(r["offset"] + r["length"] <= 1024 for r in packed)
