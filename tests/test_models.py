"""Test models that have no SQL equivalent against brute-force references or held-out labels."""

from itertools import permutations
from random import Random
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from harvestlens.operators import token_bayes
from harvestlens.operators.assemble import COUNTRY_YEAR, Panels
from harvestlens.operators.permutation import with_shuffle_p_value
from harvestlens.plans.models.alternatives import (
    RIDGE_PENALTY,
    logistic_indicator_goods,
)
from harvestlens.plans.models.backtest import (
    accuracy_permutation_test,
    naive_bayes_fit,
    naive_bayes_predict,
    with_cutoff_metadata,
)
from harvestlens.plans.models.baskets import (
    indicator_basket_cover,
    indicator_forward_selection,
)
from harvestlens.plans.models.pooled import (
    build_harvest_evidence,
    missing_income_labels,
    pooled_income_model,
)
from harvestlens.settings import DEFAULT_SETTINGS, StudySettings
from harvestlens.sources import schemas
from harvestlens.sources.folders import materialize
from harvestlens.sources.outputs import Outputs
from tests.brute_force import (
    LENIENT_SETTINGS,
    fit_naive_bayes,
    most_common_label,
    countries,
    get_eligible_items,
    group_rows,
)
from tests.helpers import assert_rows, collect_rows, run_sql_file, write_tables
from tests.odd_rows import LATE_ITEM, make_edge_case_tables


def earlier(rows):
    return [row for row in rows if row["year"] <= DEFAULT_SETTINGS.last_training_year]


def later(rows):
    return [row for row in rows if row["year"] > DEFAULT_SETTINGS.last_training_year]


@pytest.fixture(scope="module")
def items(odd_dir):
    return get_eligible_items(
        run_sql_file(odd_dir, "banded_transactions"), LENIENT_SETTINGS
    )


@pytest.fixture(scope="module")
def predictions(items):
    scored_rows = []
    for rows in filter(earlier, items.values()):
        classify = fit_naive_bayes(earlier(rows))
        scored_rows += [row | {"prediction": classify(row)} for row in later(rows)]
    return scored_rows


def test_predict_uses_saved_models(spark, odd_dir, items, tmp_path):
    features = ["fall", "rise", "dry", "normal", "wet", "unknown"]
    constant_model_rows = [
        ("Saffron", 4, feature, 1, 1, 0.0, -1.0) for feature in features
    ]
    outputs = Outputs(spark, str(tmp_path))
    models_df = spark.createDataFrame(constant_model_rows, schemas.MODELS)
    outputs.table("models").replace(with_cutoff_metadata(models_df, DEFAULT_SETTINGS))
    naive_bayes_predict(spark, odd_dir, str(tmp_path))
    result_df = (
        outputs.table("predictions").read().select("item", "prediction", "probability")
    )
    assert_rows(result_df, [("Saffron", 4, 1.0)] * len(later(items["Saffron"])))


def test_predict_rejects_models_with_mismatched_cutoff(spark, odd_dir, tmp_path):
    naive_bayes_fit(spark, odd_dir, str(tmp_path), LENIENT_SETTINGS)
    with pytest.raises(ValueError, match="up to 2000, not up to 1990"):
        naive_bayes_predict(
            spark, odd_dir, str(tmp_path), StudySettings(last_training_year=1990)
        )


def test_backtest_does_not_materialize_raw_training_rows(spark, odd_dir, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(
        "harvestlens.plans.models.backtest.materialize", materialize_spy
    )
    naive_bayes_predict(spark, odd_dir, settings=LENIENT_SETTINGS)
    rows = [
        row
        for row in run_sql_file(odd_dir, "banded_transactions")
        if row["item"] is not None
    ]
    train_groups = group_rows(earlier(rows), "item", "class", "change", "band")
    expected = (
        len(later(rows)) + len(train_groups) + len(group_rows(rows, "item", "country"))
    )
    assert max(df.count() for df in materialized_dfs) == expected


def test_logistic_fit_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("harvestlens.operators.logistic._MAX_NEWTON_STEPS", 1)
    with pytest.raises(Exception, match="No optimum"):
        logistic_indicator_goods(spark, odd_dir, LENIENT_SETTINGS).collect()


def test_basket_cover_matches_greedy_search(spark, items, tmp_path):
    expected, covered = [], set()
    rare_items = {item: rows for item, rows in items.items() if len(rows) < 500}
    tables = make_edge_case_tables()
    for source in ("crops", "livestock"):
        tables[source] = [row for row in tables[source] if row[2] in rare_items]
    while gains := {
        item: new
        for item in rare_items
        if (new := countries(rare_items[item]) - covered)
    }:
        best_item = min(gains, key=lambda item: (-len(gains[item]), item))
        covered |= gains[best_item]
        expected.append(
            (len(expected) + 1, best_item, len(gains[best_item]), len(covered))
        )
    assert 1 < len(expected) < len(rare_items)
    data_dir = write_tables(tmp_path, **tables)
    assert_rows(indicator_basket_cover(spark, data_dir, LENIENT_SETTINGS), expected)


def test_forward_selection_matches_greedy_search(spark, odd_dir, predictions):
    examples = group_rows(predictions, "country", "year").values()

    def score_basket(basket):
        is_correct = []
        for rows in examples:
            if votes := {
                (row["item"], row["prediction"])
                for row in rows
                if row["item"] in basket
            }:
                predicted_label = most_common_label(vote for _, vote in votes)
                is_correct.append(predicted_label == min(row["class"] for row in rows))
        return len(is_correct), sum(is_correct)

    expected, basket = [], set()
    for step in range(1, 6):
        candidates = group_rows(predictions, "item").keys() - basket
        best_item = min(
            candidates, key=lambda item: (-score_basket(basket | {item})[1], item)
        )
        basket.add(best_item)
        expected.append((step, best_item, *score_basket(basket)))
    assert_rows(
        indicator_forward_selection(spark, odd_dir, LENIENT_SETTINGS, steps=6), expected
    )


def test_logistic_weights_are_optimal_for_unbinned_rows(spark, odd_dir, items):
    def build_features_and_targets(rows):
        pairs = [(row["change"], abs(row["zscore"] or 0)) for row in rows]
        features = np.array([(1, change, z, change * z) for change, z in pairs])
        return features, np.eye(5)[[row["class"] - 1 for row in rows]]

    def compute_loss_and_gradient(weights, features, targets):
        exp_logits = np.exp(features @ weights.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        loss = (
            -np.log((probs * targets).sum(axis=1)).mean()
            + RIDGE_PENALTY * (weights**2).sum()
        )
        return (
            loss,
            (probs - targets).T @ features / len(features)
            + 2 * RIDGE_PENALTY * weights,
        )

    models = logistic_indicator_goods(spark, odd_dir, LENIENT_SETTINGS).collect()
    assert {model.item for model in models} == items.keys() - {LATE_ITEM}
    for model in models:
        train_rows = earlier(items[model.item])
        test_rows = later(items[model.item])
        assert (model.train_rows, model.test_rows) == (len(train_rows), len(test_rows))
        weights, train_data = np.reshape(
            model.weights, (5, 4)
        ), build_features_and_targets(train_rows)
        assert model.objective == pytest.approx(
            compute_loss_and_gradient(weights, *train_data)[0]
        )

        reference_weights = np.zeros((5, 4))
        for _ in range(2000):
            reference_loss, gradient = compute_loss_and_gradient(
                reference_weights, *train_data
            )
            reference_weights -= gradient
        assert model.objective <= reference_loss * (1 + 1e-6)

        if test_rows:
            features, targets = build_features_and_targets(test_rows)
            is_correct = (features @ weights.T).argmax(axis=1) == targets.argmax(axis=1)
            assert model.accuracy == pytest.approx(is_correct.mean())
        else:
            assert model.accuracy is None


def test_permutation_test_matches_explicit_label_permutations(
    spark, odd_dir, predictions
):
    rng = np.random.default_rng(8)
    results = accuracy_permutation_test(spark, odd_dir, LENIENT_SETTINGS).collect()
    by_item = group_rows(predictions, "item")
    assert {result.item for result in results} == by_item.keys()
    for result in results:
        y_true, y_pred = np.array(
            [(r["class"], r["prediction"]) for r in by_item[result.item]]
        ).T
        assert (result.test_rows, result.correct) == (
            len(y_true),
            (y_true == y_pred).sum(),
        )
        expected_correct = (y_true[:, None] == y_pred).sum() / len(y_true)
        assert result.expected_correct == pytest.approx(expected_correct)
        permuted_scores = np.array(
            [(rng.permutation(y_true) == y_pred).sum() for _ in range(4000)]
        )
        assert result.p_value == pytest.approx(
            np.mean(permuted_scores >= result.correct), abs=0.05
        )


def test_p_values_for_small_constant_and_large_samples(spark):
    label_permutations = np.array(list(permutations((1, 2, 2, 3))))
    exact_p_value = float(
        np.mean((label_permutations == (1, 1, 2, 3)).sum(axis=1) >= 2)
    )
    half = 5 * 10**9
    cases = [
        ([2, 1, 1], [1, 2, 1], 2, exact_p_value, 0.04),
        ([0, 9, 0], [3, 2, 4], 2, 1.0, 0.0),
        ([0, 2 * half], [half, half], half, 1.0, 0.0),
        ([half, half], [half, half], half + 50_000, 0.1587, 0.04),
        # Rare class: two rows out of ten billion, at least one of which is predicted correctly.
        ([half // 5, 9 * half // 5], [2, 2 * half - 2], 9 * half // 5, 0.19, 0.01),
    ]
    schema = "predicted array<long>, actual array<long>, correct long, p double, error double"
    padded = [
        (key, [*a, 0][:3], [*b, 0][:3], *rest)
        for key, (a, b, *rest) in enumerate(cases)
    ]
    df = spark.createDataFrame(padded, f"key int, {schema}")
    results = sorted(with_shuffle_p_value(df, "key", -1, shuffles=20_000).collect())
    assert results == sorted(
        with_shuffle_p_value(df.coalesce(1), "key", -1, 20_000).collect()
    )
    assert len(results) == len(cases)
    for result in results:
        assert abs(result.p_value - result.p) <= result.error


def test_pooled_model_meets_voting_baseline_and_can_be_reloaded(
    spark, mixed_dir, tmp_path
):
    results = collect_rows(pooled_income_model(spark, mixed_dir, str(tmp_path)))
    rows = later(run_sql_file(mixed_dir, "eligible_transactions"))
    examples = group_rows(rows, "country", "year")
    labels = {
        key: min(row["class"] for row in group) for key, group in examples.items()
    }
    assert sorted(row[:3] for row in results) == sorted(
        (*key, label) for key, label in labels.items()
    )

    predicted = {
        (country, year): prediction for country, year, _, prediction in results
    }
    votes = run_sql_file(mixed_dir, "country_income_vote")
    pooled_accuracy = mean(
        predicted[row["country"], row["year"]] == row["class"] for row in votes
    )
    assert (
        pooled_accuracy
        >= mean(row["prediction"] == row["class"] for row in votes) - 0.03
    )

    # Changing the country names and class labels must not change the predictions.
    relabelled_rows = [
        row | {"country": "x" + row["country"], "class": 3} for row in rows
    ]
    schema = schemas.TABLES["training_transactions"]
    evidence_df = build_harvest_evidence(spark.createDataFrame(relabelled_rows, schema))
    model = Outputs(spark, str(tmp_path)).table("pooled_model").read()
    assert_rows(
        token_bayes.predict(evidence_df, model, COUNTRY_YEAR, 5).drop("probability"),
        [
            ("x" + country, year, prediction)
            for (country, year), prediction in predicted.items()
        ],
    )


def test_token_model_matches_manual_calculation(spark):
    tokens = [(1, "a", 1.0), (1, "b", 1.0), (2, "a", 2.0), (3, "b", 1.0)]
    tokens += [(4, "b", 0.5), (4, "new", 9.0)]
    evidence_df = spark.createDataFrame(tokens, "id int, token string, weight double")
    labels_df = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "id int, class int")
    model = token_bayes.fit(
        evidence_df.join(labels_df, "id"), ["id"], classes=2, smoothing=1.0
    )
    (result,) = token_bayes.predict(
        evidence_df.filter("id = 4"), model, ["id"], 2
    ).collect()
    class_1_score = 3 / 5 * (2 / 6) ** 0.5
    class_2_score = 2 / 5 * (2 / 3) ** 0.5
    assert result.prediction == 1
    assert result.probability == pytest.approx(
        class_1_score / (class_1_score + class_2_score), abs=1e-5
    )


def test_imputation_recovers_held_out_income_classes(spark, odd_dir, tmp_path):
    labelled_rows = run_sql_file(odd_dir, "gdp_quintiles_known")
    labels = {(row["country"], row["year"]): row["class"] for row in labelled_rows}
    held_out = set(Random(9).sample(sorted(labels), len(labels) // 10))
    tables = make_edge_case_tables()
    tables["gdp"] = [
        (*row[:2], None) if row[:2] in held_out else row for row in tables["gdp"]
    ]
    tables["gdp"] += [("Silent land", year, None) for year in range(1900, 2015)]

    estimates = missing_income_labels(spark, write_tables(tmp_path, **tables)).collect()

    gdp_keys = {row[:2] for row in tables["gdp"] if row[0] is not None}
    production = [
        row for row in tables["crops"] + tables["livestock"] if row[0] is not None
    ]
    all_keys = gdp_keys | {row[:2] for row in production if 1968 <= row[1] <= 2016}
    assert sorted(row[:2] for row in estimates) == sorted(
        all_keys - labels.keys() | held_out
    )
    assert all(
        0.2 <= row.probability <= 1 for row in estimates if row.country != "Silent land"
    )
    assert {row[2:] for row in estimates if row.country == "Silent land"} == {
        (None, None, None)
    }
    errors = [
        abs(row["class"] - labels[row[:2]]) for row in estimates if row[:2] in held_out
    ]
    assert mean(error == 0 for error in errors) > 0.6
    assert mean(error <= 1 for error in errors) > 0.95


def test_imputes_labels_from_production_for_countries_without_gdp_or_weather(
    spark, sample_dir, tmp_path
):
    labelled_rows = run_sql_file(sample_dir, "gdp_quintiles_known")
    labels = {(row["country"], row["year"]): row["class"] for row in labelled_rows}
    held_out = set(sorted(countries(labelled_rows))[::4])
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in Panels._fields
    }
    for name in ("gdp", "weather"):
        tables[name] = [row for row in tables[name] if row["country"] not in held_out]

    estimates = missing_income_labels(spark, write_tables(tmp_path, **tables)).collect()

    predicted = {row[:2]: row["class"] for row in estimates if row.country in held_out}
    production = [
        row for row in tables["crops"] + tables["livestock"] if row["year"] >= 1968
    ]
    production_by_key = group_rows(production, *COUNTRY_YEAR)
    assert predicted.keys() == {key for key in production_by_key if key[0] in held_out}
    assert None not in predicted.values()
    eval_keys = predicted.keys() & labels.keys()
    majority_label = most_common_label(labels[key] for key in eval_keys)
    accuracy = mean(predicted[key] == labels[key] for key in eval_keys)
    assert accuracy > mean(majority_label == labels[key] for key in eval_keys)


def test_self_training_iterates_until_labels_converge(spark):
    # Each example shares a token with the next, so class 2 propagates by one example per refit.
    chained_rows = [
        (n, None, f"t{n + step}", 1 / 4**n) for n in range(6) for step in (0, 1)
    ]
    labelled_rows = [(-1, 2, "t0", 4.0), (-1, 2, "two", 1e6), (-2, 1, "one", 1e6)]
    labelled_rows += [(-2, 1, f"t{n}", 0.025 / 4**n) for n in range(7)]
    schema = "id int, class int, token string, weight double"
    evidence_df = spark.createDataFrame(chained_rows + labelled_rows, schema)
    padding_df = spark.range(10, 200_010).selectExpr("int(id)", "int(1 + id % 2) class")
    labels_df = evidence_df.select("id", "class").distinct().union(padding_df)

    def predict_classes(tolerance):
        estimates_df = token_bayes.self_train(
            evidence_df, labels_df, ["id"], 2, 1.0, tolerance
        )
        return [row["class"] for row in sorted(estimates_df.collect())]

    assert predict_classes(tolerance=1) == [2, 2, 1, 1, 1, 1]
    assert predict_classes(tolerance=0) == [2] * 6
