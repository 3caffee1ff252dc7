"""The stages alone on made-up documents, and one after the other over whole and empty tables."""

from __future__ import annotations

import importlib.util
import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which river flows through the old mill town before it reaches the northern sea?"


@pytest.fixture(scope="module")
def pipeline():
    path = os.path.join(os.path.dirname(__file__), "..", "..", "corpus_pipeline.py")
    spec = importlib.util.spec_from_file_location("corpus_pipeline", path)
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def prose(start: int, n: int = 60) -> str:
    return " ".join(f"word{start + k}" for k in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)], DOCUMENTS)


def test_all_stages(spark, pipeline, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        packed = pipeline.run(spark, folder)
        assert packed.count() > 0 and packed.filter("offset + length > 2048").count() == 0


def test_recurring_lines_go_and_own_lines_stay(spark, pipeline):
    notice = "Subscribe to our weekly newsletter for more stories like this"
    docs = documents(spark, [f"{prose(100 * k)}\n{notice}" for k in range(12)])
    kept = {r.doc_id: r for r in pipeline.own_lines(spark, docs, "").collect()}
    assert len(kept) == 12 and all(prose(100 * k) in kept[k].text for k in range(12))
    assert sum(notice in r.text for r in kept.values()) <= 1
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_one_copy_stays(spark, pipeline):
    docs = documents(spark, [prose(0), prose(1000), prose(0), prose(0)])
    kept = [r.text for r in pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept) == sorted([prose(0), prose(1000)])


def test_documents_with_a_benchmark_item_go(spark, pipeline, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [prose(0), f"{prose(200)} {ITEM} {prose(300)}", None])
    assert {r.doc_id for r in pipeline.clean_of_benchmarks(spark, docs, str(tmp_path)).collect()} == {0, 2}


def test_empty_tables(spark, pipeline, tmp_path):
    schemas = {"documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
