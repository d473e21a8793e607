"""Networks and forests on small invented examples, against plain Python where results are exact."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sparkmine.plans import reviews


def ring(n: int) -> list[tuple]:
    """Label 1 inside a circle, which no straight line tells from the rest; every fifth row is fold 1."""
    chosen = random.Random(4)
    points = [(chosen.uniform(-1, 1), chosen.uniform(-1, 1)) for _ in range(n)]
    return [([x, y], int(x * x + y * y < 0.5), i % 5 == 0) for i, (x, y) in enumerate(points)]


def test_a_search_and_its_report_build_the_features_once(spark, monkeypatch):
    rows = [(i, i % 2, "test" if i % 5 == 0 else "rest", i % 5 > 0, [float(i % 2), float(i % 3)]) for i in range(60)]
    matrix = spark.createDataFrame(rows, "review_id long, liked int, split string, in_train boolean, features array<double>")
    built = []

    class Features:
        def __init__(self, *_):
            built.append(self)

        def matrix(self):
            return matrix, ["a", "b"]

    monkeypatch.setattr(reviews, "_Features", Features)
    monkeypatch.setattr(reviews, "N_FOLDS", 2)
    monkeypatch.setattr(reviews, "N_FOREST_SETTINGS", 1)
    monkeypatch.setattr(reviews, "N_NETWORK_SETTINGS", 1)
    monkeypatch.setattr(reviews, "NETWORK_EPOCHS", 2)
    monkeypatch.setattr(reviews, "FAMILY_SPACES", {"decision_tree": ({"max_depth": [2]}, 1)})
    for job in (reviews.random_search_best_report, reviews.network_search_report, reviews.random_search_all_families):
        built.clear()
        assert job(spark, "").count() > 0 and len(built) == 1
