"""Test the language and toxicity classifiers on held-out text. The languages and insults are synthetic."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm import corpus
from tests.support import get_data_dir, create_df, rows
from watchfloor.llm import language as languages
from watchfloor.llm import toxicity
from watchfloor.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from watchfloor.llm.queries import document_languages, toxicity_scores
from watchfloor.llm.toxicity import (
    score_toxicity,
    train_from_labels,
    train_toxicity_model,
)
from watchfloor.llm.training import SparseRows, bounded_sample

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"
SYLLABLES = {
    "aa": ["ta", "ki", "mo", "ra"],
    "bb": ["at", "ik", "om", "ar"],
    "cc": ["ша", "ло", "ми"],
    "dd": ["語", "文", "字"],
}
INSULTS = ["zorkish", "blarg", "frumptious", "Gnarl"]


def random_sentence(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def random_toxic_text(rng, num_clean_words):
    words = random_sentence(rng, "aa", num_clean_words).split() + rng.choices(
        INSULTS, k=2
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def language_model(spark):
    """Train a language classifier on noisy labels: 10% are drawn at random, so 92.5% are correct."""
    rng = random.Random(1)
    true_languages = rng.choices(list(SYLLABLES), k=2_000)
    labels = [
        rng.choice(list(SYLLABLES)) if rng.random() < 0.1 else language
        for language in true_languages
    ]
    records = [
        (None, random_sentence(rng, language, 30), label)
        for language, label in zip(true_languages, labels)
    ]
    return train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*records, (1, None, "ee"), (2, "12", "ff"), (3, "text", None)],
        )
    )


def test_sample_is_bounded_distinct_and_independent_of_order(spark):
    records = [("many", f"text {i % 500}") for i in range(1_500)]
    records += [("few", "x" * 5_000), (None, "unlabelled")]
    records += [("long", f"{i:03}" * 100) for i in range(50)]
    sample = bounded_sample(
        create_df(spark, "label string, text string", records), 40, 1_000
    )
    assert sorted(sample["label"].to_pylist()) == ["few"] + ["long"] * 3 + ["many"] * 40
    assert len(set(sample["text"].to_pylist())) == 44
    assert (
        bounded_sample(
            create_df(spark, "label string, text string", records[::-1]).repartition(4),
            40,
            1_000,
        )
        == sample
    )


@pytest.mark.parametrize("long", [9_900, 200_000])
def test_long_texts_do_not_reduce_sample_size(spark, long):
    records = [("aa", f"text {i}") for i in range(1_000)] + [
        ("aa", f"{n:{long}}") for n in range(20)
    ]
    assert (
        len(
            bounded_sample(
                create_df(spark, "label string, text string", records), 800, 10_000
            )
        )
        == 800
    )


def test_learns_hundreds_of_languages_despite_very_long_texts(spark):
    rng = random.Random(6)
    letters = [chr(0x4E00 + i) for i in range(900)]

    def generate_labelled_text(language, num_chars):
        return (
            "".join(
                rng.choices(
                    [*letters[3 * language : 3 * language + 3], " "], k=num_chars
                )
            ),
            f"l{language:03}",
        )

    records = [
        (None, *generate_labelled_text(language, 30))
        for language in list(range(300)) * 5
    ]
    records += [
        (None, *generate_labelled_text(language, 80_000))
        for language in list(range(4)) * 5
    ]
    held_out_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [(None, *generate_labelled_text(language, 30)) for language in range(300)],
    )
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, records), epochs=1, most_weights=300 * 5_000
    )
    assert len(model.languages) == 300 and model.weights.size <= 300 * 5_000
    assert identify_language(held_out_df, model).filter("lang != lang_pred").isEmpty()


def test_tied_scores_resolve_to_first_language(language_model):
    zero_weight_model = replace(
        language_model, weights=np.zeros_like(language_model.weights)
    )
    assert zero_weight_model.predict([b"taki"]).to_pylist() == [
        {"lang_pred": "aa", "score": 0.25}
    ]


def test_hashed_tf_idf_matches_dense_reference():
    texts = languages._normalise_texts(
        [text.encode() for text in ("Abab, 12 ÄB!", "", "語文語 ab")]
    )
    ngram_counters = [
        Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        for text in texts
    ]
    ngrams = sorted(set().union(*ngram_counters))
    counts = np.array(
        [[counter[ngram] for ngram in ngrams] for counter in ngram_counters]
    )
    dense = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (np.log(4 / (1 + (counts > 0).sum(axis=0))) + 1)
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)

    hashed_counts = languages._count_ngrams(texts)
    vectors = languages._tf_idf(
        hashed_counts, np.log(4 / (1 + np.bincount(hashed_counts.columns))) + 1
    )
    matrix = np.zeros((3, vectors.columns.max() + 1))
    matrix[vectors.rows, vectors.columns] = vectors.values
    np.testing.assert_allclose(matrix @ matrix.T, dense @ dense.T, rtol=1e-5)
    np.testing.assert_allclose(
        np.sort(vectors.values), np.sort(dense[dense > 0]), rtol=1e-5
    )


def to_sparse_rows(dense):
    return SparseRows((dense != 0).sum(axis=1), np.nonzero(dense)[1], dense[dense != 0])


def test_sparse_ftrl_matches_dense_reference():
    rng, (l1, l2, learning_rate) = np.random.default_rng(1), (0.3, 0.1, 0.5)
    optimiser, (z, grad_sq_sum, weights) = languages._FtrlOptimiser(
        30, 20, l1, l2, learning_rate
    ), np.zeros((3, 30, 20))
    for _ in range(40):
        batch = rng.random((4, 30)) * (rng.random((4, 30)) < 0.2)
        labels = rng.integers(20, size=4)
        optimiser.learn(to_sparse_rows(batch), labels)
        exp_logits = np.exp(batch @ weights)
        gradient = batch.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(20)[labels]
        )
        z += (
            gradient
            - (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
            / learning_rate
            * weights
        )
        grad_sq_sum += gradient**2
        weights = (
            (np.abs(z) > l1)
            * (np.sign(z) * l1 - z)
            / ((0.1 + np.sqrt(grad_sq_sum)) / learning_rate + l2)
        )
    active_features, actual_weights = optimiser.nonzero_weights()
    assert (
        active_features.tolist() == np.flatnonzero(weights.any(axis=1)).tolist()
        and (weights == 0).any()
    )
    np.testing.assert_allclose(actual_weights, weights[active_features], atol=1e-4)


@pytest.mark.parametrize(("telling_weight", "overfitted"), [(0.1, False), (6.0, True)])
def test_risk_gradient_matches_finite_differences_on_both_branches(
    telling_weight, overfitted
):
    is_toxic, prior = np.arange(40) < 10, 0.4
    counts = np.column_stack(
        [is_toxic, np.random.default_rng(2).integers(3, size=(40, 3))]
    )
    params = np.array([telling_weight, 0.2, 0.1, 0.3, -3.0])

    def compute_risks(theta):
        scores = 1 / (1 + np.exp(-counts @ theta[:-1] - theta[-1]))
        negative_risk = scores[~is_toxic].mean() - prior * scores[is_toxic].mean()
        penalty = prior / 10 * (0.3 * theta[:-1] + 0.05 * theta[:-1] ** 2).sum()
        return (
            negative_risk,
            -prior * np.log(scores[is_toxic]).mean()
            + max(negative_risk, -0.5 * negative_risk)
            + penalty,
        )

    numerical_gradient = [
        (compute_risks(params + step)[1] - compute_risks(params - step)[1]) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert (compute_risks(params)[0] < 0) == overfitted
    np.testing.assert_allclose(
        toxicity._risk_gradient(to_sparse_rows(counts), is_toxic, prior, params),
        numerical_gradient,
        atol=1e-7,
    )


def test_held_out_language_predictions_are_correct_and_calibrated(
    spark, language_model
):
    rng = random.Random(2)
    records = [
        (None, random_sentence(rng, language, 30).upper(), language)
        for language in list(SYLLABLES) * 50
    ]
    predictions = rows(
        identify_language(create_df(spark, LABELLED_SCHEMA, records), language_model),
        "lang",
        "lang_pred",
        "score",
    )
    assert language_model.languages == sorted(SYLLABLES)
    assert all(language == predicted for language, predicted, _ in predictions)
    assert np.mean([score for *_, score in predictions]) == pytest.approx(
        0.925, abs=0.05
    )


def test_language_prediction_uses_full_text(spark, language_model):
    rng = random.Random(3)
    long_text_df = corpus.create_texts_df(
        spark,
        [
            (
                1,
                random_sentence(rng, "aa", 5)
                + " " * 200_000
                + random_sentence(rng, "cc", 100_000),
            )
        ],
    )
    assert rows(identify_language(long_text_df, language_model), "lang_pred") == [
        ("cc",)
    ]


def test_chunked_ngram_counting_preserves_scores(language_model, monkeypatch):
    rng = random.Random(5)
    texts = [
        random_sentence(rng, rng.choice(list(SYLLABLES)), num_words).encode()
        for num_words in (0, 1, 40, 2, 9)
    ]
    expected = language_model.predict(texts)
    monkeypatch.setattr("watchfloor.llm.language._STRETCH", 7)
    assert language_model.predict(texts) == expected


def test_stronger_l1_penalty_selects_fewer_features(spark):
    docs = spark.read.parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
    assert (
        0
        < len(train_language_model(docs, l1=0.5).features)
        < len(train_language_model(docs).features) / 2
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, language_model):
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (4, "語文 字語"),
        (4, "語文 字語"),
        (None, "taki mora rata"),
    ]
    records.append((5, "μια άγνωστη γραφή"))
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, records), "score"
    )
    predictions_df = identify_language(docs, language_model)
    corpus.assert_conflicting_columns_preserved(predictions_df)
    assert (
        rows(predictions_df.filter("doc_id < 4"), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert rows(filter_by_language_score(docs, language_model)) == rows(
        docs.filter("doc_id = 4 OR doc_id IS NULL")
    )


@pytest.mark.parametrize(
    ("records", "expected"), [([], ("und", 0.0)), ([(1, "word", "aa")], ("aa", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, records, expected):
    model = train_language_model(create_df(spark, LABELLED_SCHEMA, records))
    assert rows(
        identify_language(corpus.create_texts_df(spark, [(1, "other")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert identify_language(corpus.create_texts_df(spark, []), model).count() == 0
    assert rows(
        filter_by_language_score(
            corpus.create_texts_df(spark, [(1, "other"), (2, "12")]), model
        )
    ) == [(1, "other")]


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(spark):
    """The unlabelled set contains six times as many toxic texts as the labelled positive set."""
    rng = random.Random(4)
    positives = [(None, random_toxic_text(rng, 30)) for _ in range(100)]
    unlabelled = [
        (
            None,
            random_toxic_text(rng, 30) if i % 5 < 2 else random_sentence(rng, "aa", 30),
        )
        for i in range(1_500)
    ]
    model = train_toxicity_model(
        corpus.create_texts_df(spark, positives),
        corpus.create_texts_df(spark, unlabelled),
        prior=0.4,
    )

    long_text = random_sentence(rng, "aa", 100_000)
    held_out = [(1, random_toxic_text(rng, 50).upper()) for _ in range(50)] + [
        (0, random_sentence(rng, "aa", 50)) for _ in range(50)
    ]
    held_out += [
        (0, None),
        (0, ""),
        (0, "!"),
        (1, f"{long_text} {random_toxic_text(rng, 0)}"),
    ]
    scored_rows = rows(
        score_toxicity(corpus.create_texts_df(spark, held_out), model),
        "doc_id",
        "score",
    )
    assert len(scored_rows) == len(held_out) and all(
        0 <= score <= 1 and toxic == (score >= 0.5) for toxic, score in scored_rows
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 0), (None, 1), (1, None)],
        [(0, 1), (0, 0), (0, 1), (2, 0), (3, 0), (999, 0)],
    ],
)
def test_score_falls_back_to_prior_without_usable_training_data(spark, labels):
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, corpus.edge_case_texts(0)), "toxic", "Score"
    )
    model = train_from_labels(docs, create_df(spark, LABELS_SCHEMA, labels))
    scored_df = score_toxicity(docs, model)
    corpus.assert_conflicting_columns_preserved(scored_df, "toxic")
    assert (
        rows(scored_df, "score")
        == [(pytest.approx(0.25 if len(labels) > 3 else 0, abs=1e-5),)] * docs.count()
    )
    assert score_toxicity(corpus.create_texts_df(spark, []), model).count() == 0


def test_language_report_is_accurate_on_held_out_fold(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in corpus.load_test_table("documents")
    }
    report = rows(document_languages(spark, get_data_dir("sf0.01")))
    assert [row[:2] for row in report] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, predicted, _ in report
                if held_out
            ]
        )
        > 0.97
    )


def test_toxicity_report_is_accurate_on_held_out_fold(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in corpus.load_test_table("labels", "sf0.1")
    }
    report = rows(toxicity_scores(spark, get_data_dir("sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in report
    )
    eval_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in report
        if held_out and doc_id in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) < 0.02


@pytest.mark.parametrize(
    ("report", "folds", "fold"), [(document_languages, 3, 1), (toxicity_scores, 5, 0)]
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, report, folds, fold
):
    held_out = crc32(col("doc_id").cast("string")) % folds == fold
    for name, column, corrupted_label in (
        ("documents", "lang", lit("xx")),
        ("labels", "toxic", 1 - col("toxic")),
    ):
        source_df = spark.read.parquet(f"{get_data_dir('sf0.001')}/{name}.parquet")
        corrupted_df = source_df.withColumn(
            column, when(held_out, corrupted_label).otherwise(col(column))
        )
        corrupted_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(report(spark, str(tmp_path))) == rows(
        report(spark, get_data_dir("sf0.001"))
    )
