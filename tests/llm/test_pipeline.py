"""Every pipeline stage on small tables with repeated rows, nulls and shared ids, and on an empty one."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

rng = random.Random(11)
prose = lambda n: " ".join(rng.choice(["ant", "bee", "cow", "dog", "eel", "fox", "gnu", "hen"]) + str(rng.randrange(99)) for _ in range(n))
LONG, OTHER, LEAK = prose(60), prose(60), prose(20)
ROWS = [(1, LONG), (1, LONG), (2, LONG), (3, OTHER), (3, LONG), (None, prose(50)), (None, f"so {LEAK} it is"), (4, prose(9)),
        (5, f"and {LEAK}"), (6, None), (7, "")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _id string")


def pairs(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_one_of_each_group_stays(spark, root):
    kept = pairs(corpus_pipeline.keep_one_of_each(spark, table(spark, ROWS), root))
    gone = [(2, LONG), (3, LONG), (7, "")]
    assert kept == sorted([r for r in dict.fromkeys(ROWS) if r not in gone], key=str)


def test_leaks_go_also_without_an_id(spark, root):
    kept = pairs(corpus_pipeline.drop_benchmark_leaks(spark, table(spark, ROWS), root))
    assert kept == sorted([r for r in ROWS if LEAK not in (r[1] or "")], key=str)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_an_empty_table_passes_every_stage(spark, root, name, stage):
    docs = table(spark, [])
    done = stage(spark, docs, root)
    assert done.count() == 0
    assert name == "packing" or done.columns == docs.columns
