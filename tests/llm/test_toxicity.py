import numpy as np

from recaudo.llm.toxicity import drop_toxic, held_out, toxicity_scores, train

from .conftest import ODD

#: Made-up insults for the test.
RUDE = ["grobnik", "grobnikar", "zwuffel", "zwuffelo"]


def labelled(spark, docs_of, prose, n=600):
    rows = [(k, f"{prose(30)} {RUDE[k % 4]} {prose(20)}" if k % 5 == 0 else prose(50)) for k in range(n)]
    known = [(k, 1, int(k % 5 == 0)) for k in range(n) if k % 3]
    return docs_of(rows), spark.createDataFrame(known, "doc_id long, quality int, toxic int")


def test_held_out_texts_are_told_apart(spark, docs_of, prose):
    docs, labels = labelled(spark, docs_of, prose)
    found = [r for r in toxicity_scores(docs, labels).collect() if r.held_out]
    assert 60 < len(found) < 180
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    kept = {r.doc_id for r in drop_toxic(docs, labels).collect()}
    assert len([k for k in kept if k % 5]) >= 470 and len([k for k in kept if k % 5 == 0]) <= 6


def test_labels_of_held_out_texts_are_not_used(spark, docs_of, prose):
    docs, labels = labelled(spark, docs_of, prose, 200)
    others = labels.filter(~held_out(labels["doc_id"]))
    assert sorted(toxicity_scores(docs, labels).collect()) == sorted(toxicity_scores(docs, others).collect())


def test_the_unlabelled_part_is_corrected_for_toxic_texts():
    # Feature 0 marks toxic texts, half of the unlabelled ones with it are toxic too.
    rows = [np.array([0])] * 100 + [np.array([0])] * 30 + [np.array([1])] * 70
    toxic, unlabelled = np.repeat([1.0, 0.0], 100), np.repeat([0.0, 1.0], 100)
    weights = train(rows, toxic, unlabelled, 2, prior=0.3)
    assert weights[0] + weights[2] > 1 and weights[1] + weights[2] < -1


def test_odd_rows_and_no_labels(spark, docs_of):
    docs, labels = docs_of(ODD).withColumnRenamed("lang", "score"), "doc_id long, quality int, toxic int"
    for rows in ([], [(None, 1, 1), (4, None, None), (5, 1, 1), (5, 1, 1)]):
        found = toxicity_scores(docs, spark.createDataFrame(rows, labels)).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert drop_toxic(docs, spark.createDataFrame([], labels)).columns == docs.columns
    assert toxicity_scores(docs.limit(0), spark.createDataFrame([], labels)).count() == 0
