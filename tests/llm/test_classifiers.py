import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    add_insults,
    generate_words,
    generate_text,
    corrupt_text,
)
from thermolake.llm import quality
from thermolake.llm.language_id import fit_languages
from thermolake.llm.quality import fit_quality
from thermolake.llm.toxicity import TrainingConfig, fit_toxicity, compute_risk_gradients

# Syllables for each synthetic test language.
LANGUAGES = {
    "xa": "ba ko ri mu ten sal".split(),
    "xb": "sch ung ein ba keit ü".split(),
    "xc": "ля ско ви при ной ть".split(),
    "xd": "山 川 の は 人 です".split(),
}


def scores(model, df):
    return np.array(collect_by_doc_id(df.withColumn("score", model.score()), "score"))


def create_quality_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def mixed_texts():
    """Generate a corpus in which every fifth text is toxic."""
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(1000)]
    return [
        text if index % 5 else add_insults(rng, text)
        for index, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(max_toxic=40, max_unlabelled=400)]
)
def test_toxicity_model_learns_when_most_positives_are_unlabelled(
    spark, mixed_texts, training
):
    toxic_ids = spark.range(0, 800, 15).toDF("doc_id")
    model = fit_toxicity(documents(spark, mixed_texts[:800]), toxic_ids, 0.2, training)
    predicted = scores(model, documents(spark, mixed_texts[800:])) >= 0.5
    assert (predicted == (np.arange(200) % 5 == 0)).mean() >= 0.98


def test_toxicity_model_learns_inflected_stem_from_two_examples(spark, mixed_texts):
    rng = Random(4)

    def make_toxic_text():
        # Use a synthetic stem that appears nowhere else in the corpus.
        return " ".join(
            [
                generate_text(rng),
                *(f"quolx{suffix}" for suffix in generate_words(rng, 5)),
            ]
        )

    texts = [make_toxic_text(), make_toxic_text(), *mixed_texts[2:]]
    toxic_ids = spark.range(0, 1000, 10).union(spark.range(1, 2)).toDF("doc_id")
    model = fit_toxicity(documents(spark, texts), toxic_ids, 0.2)
    toxic_score, clean_score = scores(
        model, documents(spark, [make_toxic_text(), generate_text(rng)])
    )
    assert clean_score < 0.5 <= toxic_score


@pytest.mark.parametrize("texts", [[None, "?!", "some words"], ["same words"] * 2])
def test_toxicity_scores_are_zero_without_discriminative_words(spark, texts):
    model = fit_toxicity(documents(spark, texts), spark.range(2).toDF("doc_id"), 0.9)
    assert not scores(model, documents(spark, texts)).any()


def test_risk_gradients_correct_negative_risk_on_clean_text():
    clean_weights, toxic_weights, neutral_probs = np.array(
        [[-0.5, 1.0], [0.5, 0.0], [0.5, 0.5]]
    )
    baseline = compute_risk_gradients(
        neutral_probs, neutral_probs, clean_weights, toxic_weights
    )
    overfitted = compute_risk_gradients(
        np.array([0.9, 0.1]), neutral_probs, clean_weights, toxic_weights
    )
    assert np.allclose(baseline, [[-0.125, 0.25], [-0.125, 0]])
    assert np.allclose(overfitted, [[0.045, -0.09], [0, 0]])


def test_toxicity_model_handles_edge_case_rows(spark, mixed_texts):
    rows = corpora.EDGE_CASE_ROWS + list(enumerate(mixed_texts, 100))
    toxic_ids = [(None,), (-1,), *[(doc_id,) for doc_id in range(100, 1100, 10)] * 2]
    toxic_ids = spark.createDataFrame(toxic_ids, "doc_id BIGINT")
    model = fit_toxicity(
        corpora.with_clashing_columns(corpora.rows(spark, rows)), toxic_ids, 0.2
    )

    docs = corpora.create_edge_case_documents(spark)
    actual = scores(model, docs)
    assert actual[0] == actual[1] == actual.min()
    assert corpora.sort_rows(model.without_toxic(docs).collect()) == corpora.sort_rows(
        docs.collect()
    )
    toxic_tail_text = " ".join(
        [corpora.LONG_TEXT, *(f"{s}ko" for s in corpora.INSULT_STEMS * 100)]
    )
    assert model.without_toxic(documents(spark, [toxic_tail_text])).isEmpty()


def test_toxicity_scores_are_zero_without_positive_examples(spark):
    model = fit_toxicity(documents(spark, []), spark.range(3).toDF("doc_id"), 0.1)
    assert not scores(model, corpora.create_edge_case_documents(spark)).any()
    assert model.without_toxic(documents(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def graded_texts():
    """Generate a corpus in which every fourth text is low quality."""
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(400)]
    return [
        text if index % 4 else corrupt_text(rng, text)
        for index, text in enumerate(texts)
    ]


def test_quality_model_classifies_held_out_texts(spark, graded_texts):
    labels = create_quality_labels(
        spark, ((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200))
    )
    model = fit_quality(documents(spark, graded_texts), labels)
    filtered_df = model.only_good(documents(spark, graded_texts[200:]))
    assert collect_by_doc_id(filtered_df, "text") == [
        text for n, text in enumerate(graded_texts[200:]) if n % 4
    ]


def test_quality_scores_match_gaussian_posterior_with_shrinkage(spark):
    rng = Random(3)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(120)]
    is_good = np.arange(120) % 3 > 0
    labels = create_quality_labels(spark, enumerate(is_good.astype(int).tolist()))
    model = fit_quality(documents(spark, texts), labels, pooling=0.2, shrinkage=0.3)

    features = quality.extract_features(pa.array(texts))
    samples_by_class = [features[is_good], features[~is_good]]
    covariances = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    densities = []
    for samples, class_cov in zip(samples_by_class, covariances):
        cov = 0.8 * class_cov + 0.1 * sum(covariances)
        cov = 0.7 * cov + np.diag(0.3 * np.diag(cov) + 1e-4)
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(cov) * centred).sum(axis=1)
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(cov))
        )
    assert scores(model, documents(spark, texts)) == pytest.approx(
        densities[0] / sum(densities)
    )


def test_quality_features_are_computed_independently_per_text():
    texts = ["Go go GO! a b c, a b c\n#1", "1 go"]
    features = quality.extract_features(pa.array(texts))
    per_byte = np.array([3, 1, 1, 1, 1, 1]) / (25 + 60)
    per_word = np.array([5, 2, 1, 2]) / (10 + 10)
    expected = [
        np.log(20),
        np.log((13 + 50) / 20),
        *np.arcsin(np.sqrt([*per_byte, *per_word])),
    ]
    assert features[0] == pytest.approx(expected)
    assert features[1] == pytest.approx(
        quality.extract_features(pa.array(texts[1:]))[0]
    )


def test_quality_model_handles_edge_case_rows_and_missing_class(spark):
    docs = corpora.create_edge_case_documents(spark)
    labels = create_quality_labels(
        spark, [(0, 0), (8, 0), (8, 0), (9, 1), (5, None), (None, 1), (6, 7)]
    )
    actual = scores(fit_quality(docs, labels), docs)
    assert len(actual) == len(corpora.EDGE_CASE_ROWS)
    assert 0 <= actual.min() <= actual[0] == actual[1] < 0.5 < actual.max() <= 1
    assert (scores(fit_quality(docs, labels.where("quality = 0")), docs) == 0).all()
    assert (scores(fit_quality(documents(spark, []), labels), docs) == 1).all()


def create_multilingual_documents(spark, seed, count, languages=LANGUAGES):
    """Create documents that cycle through the languages, each ending in two words of the first."""
    rng, names = Random(seed), list(languages)
    labels = [names[index % len(names)] for index in range(count)]
    texts = [
        " ".join(
            generate_words(rng, rng.randint(8, 60), languages[name])
            + generate_words(rng, 2, languages[names[0]])
        )
        for name in labels
    ]
    return documents(spark, texts, lang=labels)


def test_language_id_classifies_held_out_texts(spark):
    held_out_df = create_multilingual_documents(spark, 2, 200).withColumn(
        "text", F.upper("text")
    )
    predictions_df = fit_languages(
        create_multilingual_documents(spark, 1, 200)
    ).identify(held_out_df)
    assert collect_by_doc_id(predictions_df, "lang_pred") == collect_by_doc_id(
        held_out_df, "lang"
    )
    assert all(0.5 < score <= 1 for score in collect_by_doc_id(predictions_df, "score"))


def test_language_id_corrects_for_saturated_bloom_filter_false_positives(spark):
    languages = {"rich": list(string.ascii_lowercase), "poor": LANGUAGES["xc"]}
    model = fit_languages(
        create_multilingual_documents(spark, 1, 100, languages), slots=2**13, probes=2
    )
    assert dict(zip(model.languages, model.false_positive_rates))["rich"] > 0.7
    rng = Random(2)
    unseen_words = generate_words(rng, 2000, "αβγδεζηθικλμνξοπ")
    text = " ".join(generate_words(rng, 1000, languages["poor"]) + unseen_words)
    _, language, score = model.identify(documents(spark, [text])).first()
    assert language == "poor" and score < 0.7


def test_language_id_supports_more_than_64_languages(spark):
    letters = [chr(code) for code in range(0x4E00, 0x4E00 + 3 * 70)]
    docs = create_multilingual_documents(
        spark, 1, 140, {f"l{n}": letters[3 * n : 3 * n + 3] for n in range(70)}
    )
    predictions_df = fit_languages(docs, slots=2**14).identify(docs)
    assert collect_by_doc_id(predictions_df, "lang_pred") == collect_by_doc_id(
        docs, "lang"
    )


def test_language_id_handles_edge_case_rows_and_ties(spark):
    texts = ["zzz zzz", "zzz", None, "one", "123"]
    model = fit_languages(
        documents(spark, texts, lang=["more", "less", "none", None, "digits"])
    )
    assert model.languages == ("more", "less")
    assert collect_by_doc_id(
        model.identify(documents(spark, ["zzz"])), "lang_pred"
    ) == ["more"]

    docs = corpora.create_edge_case_documents(spark)
    predictions_df = model.identify(docs)
    assert predictions_df.count() == len(corpora.EDGE_CASE_ROWS)
    assert (
        collect_by_doc_id(predictions_df, "lang_pred")[:11]
        == ["und"] * 5 + ["more"] * 6
    )
    untrained_model = fit_languages(
        documents(spark, []).withColumn("lang", F.lit("xa"))
    )
    assert set(untrained_model.identify(docs).drop("doc_id").collect()) == {
        ("und", 0.0)
    }
    assert model.identify(documents(spark, [])).isEmpty()
