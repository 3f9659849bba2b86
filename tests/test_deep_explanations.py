"""SHAP values for a large synthetic batch on a realistically sized tree."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lanewise.model import kernel
from lanewise.model.trees import TreeModel
from tests import brute_force, builders

FEATURE_NAMES = ["lpi", "temp_c", "rain_mm", "quantity", "unit_price", "gdp_ppp"]
ROW_COUNT = 20_000


def build_full_tree(rng, depth):
    if depth == 0:
        return rng.uniform(-1, 1), rng.uniform(1, 50)
    return (
        rng.choice(FEATURE_NAMES),
        rng.random(),
        *(build_full_tree(rng, depth - 1) for _ in "yn"),
    )


def test_large_tree_reuses_contributions_across_rows(spark, monkeypatch):
    features = [(name, False, 1.0) for name in FEATURE_NAMES]
    model_record = builders.model(1, features, [build_full_tree(random.Random(3), 6)])
    ensemble = TreeModel.from_record(spark, model_record).ensemble()
    values = np.random.default_rng(3).random((len(FEATURE_NAMES), ROW_COUNT))
    batch = pa.record_batch(
        {name: values[i] for i, (name, _) in ensemble.inputs.items()}
    )
    original_tree_contributions = kernel._tree_contributions
    input_sizes = []

    def spy_tree_contributions(root, columns):
        input_sizes.extend(map(len, columns.values()))
        return original_tree_contributions(root, columns)

    monkeypatch.setattr(kernel, "_tree_contributions", spy_tree_contributions)
    contributions = ensemble.contributions(batch)
    assert max(input_sizes) <= 1024
    assert contributions.sum(1) + ensemble.base_value() == pytest.approx(
        ensemble.margins(batch)
    )
    for i in range(0, ROW_COUNT, 2000):
        expected = brute_force.shapley_values(
            model_record, dict(zip(FEATURE_NAMES, values[:, i].tolist()))
        )
        assert contributions[i] == pytest.approx(list(expected.values()), abs=1e-11)
