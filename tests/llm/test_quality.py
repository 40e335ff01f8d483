import numpy as np

from clientele.llm.quality import FEATURES, Discriminant, document_quality, learn_quality, measure, score_quality


def test_scores_equal_the_densities_of_two_normal_distributions():
    rng = np.random.default_rng(0)
    k = 3
    parts = {label: rng.normal(label, 1 + label, (500, k)) @ rng.normal(size=(k, k)) for label in (0, 1)}
    classes = {label: (len(x), x.mean(axis=0), np.cov(x.T, bias=True)) for label, x in parts.items()}
    x = np.vstack([parts[0][:20], parts[1][:20]])

    def density(n, mean, covariance):
        d = x - mean
        return n * np.exp(-0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(covariance), d)) / np.sqrt(np.linalg.det(covariance))

    zero, one = density(*classes[0]), density(*classes[1])
    assert np.allclose(Discriminant(classes, shrinkage=0, floor=0).score(x), one / (zero + one), atol=0.05)


def test_odd_texts_and_missing_labels(spark, make_docs):
    measured = measure(make_docs([None, "", "   ", "x" * 200_000, "One fine sentence, and another.", (0, "an id again")]))
    assert all(len(r.features) == len(FEATURES) and np.isfinite(r.features).all() for r in measured.collect())
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in score_quality(measured, learn_quality(measured, none)).collect()} == {0.5}
    assert score_quality(measured.limit(0), learn_quality(measured, none)).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.98
