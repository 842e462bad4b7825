from collections import Counter

import corpus_pipeline
from sensorlake.llm.near_duplicates import near_duplicates
from sensorlake.llm.secrets import find_secrets
from tests.conftest import data_dir
from tests.llm.samples import CLASHING, ODD, documents, prose


def run_stages(spark, docs, folder=""):
    """The result of each stage by name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stage(spark, docs, folder).cache()
    return results


def test_what_each_stage_leaves(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = run_stages(spark, docs, folder)
    ids = {name: [r.doc_id for r in result.select("doc_id").collect()] for name, result in results.items()}
    assert all(result.columns == docs.columns for name, result in results.items() if name != "pack")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()}
    judged = [quality[i] for i in ids["quality"] if i in quality]
    assert sum(judged) >= 0.99 * sum(quality.values()) and len(judged) - sum(judged) <= 0.1 * (len(quality) - sum(quality.values()))
    groups = {r.doc_id: r.component_id for r in near_duplicates(results["quality"], words=5, percent=80).collect()}
    assert Counter(groups[i] for i in ids["near_duplicates"]) == dict.fromkeys(groups.values(), 1)
    assert sorted(ids["secrets"]) == sorted(ids["near_duplicates"])
    assert not any(find_secrets(r.text) for r in results["secrets"].collect())
    texts = {r.doc_id: r.text for r in results["secrets"].collect()}
    assert all(r.text == texts[r.doc_id] for r in results["mix"].collect())
    assert max(Counter(ids["mix"]).values()) > 1
    pieces = results["pack"].collect()
    assert Counter(r.doc_id for r in pieces if r.start == 0) == Counter(ids["mix"])
    assert max(Counter((r.sequence_id, r.doc_id, r.start) for r in pieces).values()) == 1


def test_odd_rows_and_an_empty_table(spark):
    rows = documents(spark, [*ODD, *(prose(i, 80) for i in range(150)), *[prose(1, 80)] * 5], **CLASHING)
    results = run_stages(spark, rows)
    assert results["mix"].columns == rows.columns and results["pack"].count() > 0
    assert {name: r.count() for name, r in run_stages(spark, rows.where("false")).items()} == dict.fromkeys(results, 0)


def test_run_packs_the_documents_of_a_folder(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).selectExpr("sum(length)").first()[0] > 100_000
