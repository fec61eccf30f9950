"""Brute-force reference implementations of the models, used to verify job results."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from math import log

from harvestlens.settings import StudySettings

# Thresholds low enough for most items in the edge-case tables to get a model.
LENIENT_SETTINGS = StudySettings(min_countries=5, min_transactions=50)


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by a single key's value, or by a tuple of values for multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def countries(rows: Iterable[dict]) -> set[str]:
    """Return the distinct countries in the rows."""
    return {row["country"] for row in rows}


def get_eligible_items(
    rows: Iterable[dict], settings: StudySettings
) -> dict[str, list[dict]]:
    """Group rows by item, keeping non-null items that meet the row and country thresholds."""
    return {
        item: item_rows
        for item, item_rows in group_rows(rows, "item").items()
        if item is not None
        and len(item_rows) >= settings.min_transactions
        and len(countries(item_rows)) >= settings.min_countries
    }


def most_common_label(labels: Iterable[int]) -> int:
    """Return the most frequent label, breaking ties by lowest label."""
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


def fit_majority_classifier(train_rows: Sequence[dict]) -> Callable[[dict], int]:
    """Return a classifier that always predicts the most frequent training class."""
    majority_label = most_common_label(row["class"] for row in train_rows)
    return lambda row: majority_label


def fit_naive_bayes(train_rows: Sequence[dict]) -> Callable[[dict], int]:
    """Fit multinomial Naive Bayes with smoothing 1 on the six change and rainfall indicators."""
    class_counts = Counter(row["class"] for row in train_rows)
    feature_counts = Counter(
        (row["class"], row[name]) for row in train_rows for name in ("change", "band")
    )

    def score(label: int, row: dict) -> float:
        prior = (class_counts[label] + 1) / (len(train_rows) + len(class_counts))
        likelihoods = (
            (feature_counts[label, row[name]] + 1) / (2 * class_counts[label] + 6)
            for name in ("change", "band")
        )
        return round(log(prior) + sum(map(log, likelihoods)), 9)

    return lambda row: min(class_counts, key=lambda label: (-score(label, row), label))


def holdout_accuracy(
    rows: Sequence[dict], is_train_row: Callable[[dict], bool], fit: Callable
) -> float | None:
    """Fit on the training rows and return holdout accuracy, or None if either split is empty."""
    train_rows = [row for row in rows if is_train_row(row)]
    test_rows = [row for row in rows if not is_train_row(row)]
    if not train_rows or not test_rows:
        return None
    predict = fit(train_rows)
    return sum(predict(row) == row["class"] for row in test_rows) / len(test_rows)
