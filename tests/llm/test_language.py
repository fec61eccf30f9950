"""Test the CRF against path enumeration, and language identification on held-out text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestlens.llm.crf import ChainCrf, Example, SparseFeatures
from harvestlens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from harvestlens.llm.queries import read_corpus_table, document_languages
from tests.llm.corpus import documents, make_edge_case_documents, words

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa"),
    "bb": ("sch", "ür", "ein", "ge", "ne", "sa"),
    "cc": ("при", "вет", "ми", "ро", "да", "не"),
}


def generate_text(lang: str, seed: int, count: int) -> str:
    return " ".join(words(seed, count, SYLLABLES[lang]))


def make_random_crf() -> ChainCrf:
    crf, rng = ChainCrf(3), np.random.default_rng(12)
    crf.transitions[:] = rng.normal(size=(3, 3))
    crf.weights[:, :6] = rng.normal(size=(3, 6))
    return crf


def path_probabilities(crf: ChainCrf, scores: np.ndarray) -> dict[tuple, float]:
    def compute_weight(path: tuple) -> float:
        transition_score = sum(float(crf.transitions[pair]) for pair in pairwise(path))
        return np.exp(
            transition_score
            + sum(float(scores[label, i]) for i, label in enumerate(path))
        )

    weights = {
        path: compute_weight(path) for path in product(range(3), repeat=scores.shape[1])
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, generate_text(lang, n, 120)) for n in range(25) for lang in SYLLABLES
    ]
    rows += [
        (None, generate_text("aa", 0, 50)),
        ("aa", None),
        ("bb", ""),
        ("none", "123 …"),
        rows[0],
    ]
    return spark.createDataFrame(rows, "lang string, text string").withColumn(
        "label", F.lit("x")
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def predict(spark, model, rows) -> dict:
    predictions_df = documents(spark, rows).select(
        "text", identify_language("text", model)
    )
    assert predictions_df.count() == len(rows)
    return dict(predictions_df.collect())


def test_marginals_match_path_enumeration():
    crf = make_random_crf()
    lengths = [1, 4, 2, 5, 3] * 40
    scores = np.random.default_rng(13).normal(size=(3, sum(lengths))).astype(np.float32)
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    expected = np.zeros(scores.shape)
    for start, length in zip(np.flatnonzero(is_first), lengths):
        for path, probability in path_probabilities(
            crf, scores[:, start:][:, :length]
        ).items():
            expected[path, range(start, start + length)] += probability
    assert crf.marginals(scores, is_first) == pytest.approx(expected, abs=1e-4)


def test_evidence_propagates_across_long_sequence():
    crf = ChainCrf(2)
    scores = np.zeros((2, 600), np.float32)
    crf.transitions[:], scores[0, 300] = 25 * np.eye(2), np.log(3)
    assert crf.marginals(scores, np.arange(600) == 0)[0] == pytest.approx(
        0.75, abs=1e-3
    )


def test_gradients_match_finite_differences():
    crf, labels = make_random_crf(), (0, 2, 2, 1)
    features = SparseFeatures(
        np.array([0, 0, 1, 2, 3, 3]), np.array([0, 1, 1, 2, 3, 0]), 4
    )
    gradients = crf.gradients(Example(features, np.array(labels), np.arange(4) == 0))
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in product(range(3), repeat=2):
            log_likelihoods = []
            for delta in (0.01, -0.02):
                params[index] += delta
                probabilities = path_probabilities(crf, crf.scores(features))
                log_likelihoods.append(np.log(probabilities[labels]))
            params[index] += 0.01
            assert gradient[index] == pytest.approx(
                -np.diff(log_likelihoods)[0] / 0.02, abs=1e-3
            )


def test_detects_language_switches_at_exact_word_boundaries(spark, model):
    # The middle word is valid in two languages, so its label depends on the surrounding context.
    parts = ["kalo mitu " * 6, "einge schür nesa geein ürsch ", "привет мирода " * 2]
    text = "😀 " + "".join(parts)
    prediction = predict(spark, model, [(1, text)])[text]
    assert [
        (lang, text[start:end] + " ") for lang, start, end in prediction.segments
    ] == [*zip(SYLLABLES, parts)]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(12 / 21, abs=0.05),
    )
    assert (model.crf.transitions.argmax(axis=1) == range(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    for rows in ([*make_edge_case_documents(), (1, "12 … 😀 ²")], [(1, None)]):
        for text, prediction in predict(spark, model, rows).items():
            if any(map(str.isalpha, text or "")):
                assert (
                    prediction.lang_pred in SYLLABLES and 0.33 < prediction.score <= 1
                )
            else:
                assert prediction == ("und", 0, [])


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_model(training.repartition(5))
    assert np.array_equal(refitted_model.crf.weights, model.crf.weights)


def test_duplicates_do_not_reduce_language_sample_size(spark, monkeypatch):
    original_example = LanguageModel.example

    def capture_training_sample(rows: list[tuple]) -> list[tuple]:
        captured = []

        def record_passages(model, passages):
            captured.extend(
                zip(passages["label"].to_pylist(), passages["text"].to_pylist())
            )
            return original_example(model, passages)

        monkeypatch.setattr(LanguageModel, "example", record_passages)
        fit_language_model(spark.createDataFrame(rows, "lang string, text string"), 150)
        return captured

    # Each text is one passage, and the last language has fewer passages than its sampling quota.
    sizes = {"aa": 200, "bb": 200, "cc": 20}
    rows = [
        (lang, generate_text(lang, n, 5))
        for lang, size in sizes.items()
        for n in range(size)
    ]
    sample = capture_training_sample(rows + [rows[0], rows[-1]] * 5000)
    assert np.bincount([label for label, _ in sample]).tolist() == [50, 50, 20]
    assert sample == capture_training_sample(rows)


def test_model_fitted_without_labels_predicts_undetermined(spark, training):
    empty_model = fit_language_model(training.filter("lang IS NULL"))
    assert predict(spark, empty_model, [(1, "kalo")]) == {"kalo": ("und", 0, [])}


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir).select("doc_id", "lang")
    rows = document_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
