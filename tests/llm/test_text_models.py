
import numpy as np

from loggerlake.llm import language, text_quality
from loggerlake.llm.corpus_queries import document_languages, document_quality

ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !?"), (5, "x" * 50_000), (5, "x" * 50_000), (None, "été à la maison")]


def test_held_out_languages(spark, root):
    found = document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out AND lang IS NOT NULL")
    assert held_out.count() > 100
    assert held_out.where("lang = lang_pred").count() >= 0.98 * held_out.count()


def test_held_out_quality(spark, root):
    found = document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() >= 0.95
    assert set(found["quality"]) == {0, 1}


def test_odd_texts_get_a_language(spark):
    learned = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et la maison", "fr"), (None, "de"), ("x", None)] * 3, "text string, lang string"
    )
    model = language.fit_language_model(learned)
    assert model.languages == ["en", "fr"]
    rows = spark.createDataFrame([(*r, "x", 0.5) for r in ODD], "doc_id bigint, text string, lang_pred string, score double")
    got = language.predict_language(rows, model).collect()
    assert len(got) == len(ODD)
    assert [r["lang_pred"] for r in sorted(got, key=lambda r: r["doc_id"] or 9)[:4]] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"] for r in language.known_language_texts(rows, model, 0.0).collect()} == {5, None}
    empty = language.fit_language_model(learned.limit(0))
    assert {r["lang_pred"] for r in language.predict_language(rows, empty).collect()} == {"und"}


def test_odd_texts_get_a_quality(spark):
    rows = spark.createDataFrame(ODD, "doc_id bigint, text string")
    measured = text_quality.statistics_table(rows)
    unfitted = text_quality.fit_quality_model(measured.limit(0).selectExpr("*", "1 AS quality"))
    assert {round(r["score"], 6) for r in text_quality.score_quality(measured, unfitted).collect()} == {0.5}
    one_class = text_quality.fit_quality_model(measured.selectExpr("*", "1 AS quality"))
    scores = [r["score"] for r in text_quality.score_quality(measured, one_class).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_discriminant_equals_normal_densities():
    rng = np.random.default_rng(1)
    n = len(text_quality.STATISTICS)
    factor = np.tril(rng.normal(size=(n, n)) * 0.2) + np.eye(n)
    model = text_quality.QualityModel(
        np.zeros(n), np.ones(n), np.zeros((2, n)), np.stack([np.eye(n), np.linalg.inv(factor)]), np.array([0.0, -np.log(np.diag(factor)).sum()])
    )
    x = rng.normal(size=(5, n)).clip(-2, 2)
    covariance = factor @ factor.T
    good = -0.5 * np.einsum("ij,jk,ik->i", x, np.linalg.inv(covariance), x) - 0.5 * np.linalg.slogdet(covariance)[1]
    bad = -0.5 * (x**2).sum(axis=1)
    assert np.allclose(text_quality.quality_scores(x, model), 1 / (1 + np.exp(bad - good)))
