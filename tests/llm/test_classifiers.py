from pyspark.sql import functions as F

from sensorlake.llm.quality import drop_low_quality, score_quality, votes
from sensorlake.llm.queries import quality_scores, table, toxicity_scores
from sensorlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import data_dir
from tests.llm.samples import CLASHING, ODD, documents, prose


def test_toxicity_learns_words_and_pairs(spark):
    # Invented stand-ins for insults: "w1x" alone, and the pair "you zork".
    texts = [f"{prose(i, 40)} {('w1x', 'you zork', 'you', 'zork')[i % 4]} {prose(i + 999, 30)}" for i in range(1200)]
    rows = documents(spark, texts, **CLASHING)
    labels = rows.select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic"), F.lit("x").alias("score"))
    labels = labels.union(spark.createDataFrame([(3, None, "y"), (10**6, 1, "z")], labels.schema))
    model = fit_toxicity(rows, labels.where("doc_id < 900 or toxic is null"))
    scored = score_toxicity(rows, model).where("doc_id >= 900").collect()
    assert sum(r.predicted == (r.doc_id % 4 < 2) for r in scored) >= 0.97 * len(scored)
    odd = score_toxicity(documents(spark, ODD), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == len(ODD)


def test_toxicity_without_labels(spark):
    rows = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_toxicity(rows, fit_toxicity(rows, none)).collect()
    assert {r.predicted for r in scored} == {0}


def test_held_out_toxicity(spark):
    folder = data_dir("sf0.1")
    held = toxicity_scores(spark, folder).where("held_out").join(table(spark, folder, "labels").where("toxic is not null"), "doc_id").collect()
    caught = [r.predicted for r in held if r.toxic == 1]
    assert sum(caught) >= 0.8 * len(caught)
    assert sum(r.predicted for r in held if r.toxic == 0) <= 0.01 * len(held)


def test_quality_agrees_with_labels_it_never_saw(spark):
    folder = data_dir("sf0.01")
    rows = quality_scores(spark, folder).join(table(spark, folder, "labels").where("quality is not null"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    assert sum(good) >= 0.99 * len(good)
    assert sum(r.kept for r in rows if r.quality == 0) <= 0.1 * (len(rows) - len(good))


def test_quality_of_odd_rows(spark):
    rows = documents(spark, [*ODD, *(prose(i, 80) for i in range(200)), *("SPAM!! " * 90 for _ in range(30))], **CLASHING)
    kept = {r.doc_id: r.kept for r in score_quality(rows).collect()}
    assert len(kept) == rows.count()
    assert not kept[0] and not kept[1] and not kept[2] and all(kept[len(ODD) + i] for i in range(200)) and not kept[len(ODD) + 210]
    left = drop_low_quality(rows)
    assert left.columns == rows.columns and left.count() == sum(kept.values())
    assert score_quality(rows.where("false")).count() == 0
    assert votes("") == (0,) * 7
