"""Small test cases with hand-computed results: ties, missing values and single-class inputs."""

import math

import pytest

from lanewise import queries, schemas
from lanewise.evaluation.drift import compute_feature_drift
from lanewise.sources.tables import small_table
from tests.builders import LOOKUP_TABLES, model, scores, write_tables
from tests.comparison import index_by_key

TREES = [
    ("quantity", 2.0, (0.5, 6.0), (-0.5, 2.0)),
    ("city", ["Lyon"], (1.0, 4.0), ("quantity", 3.0, (0.0, 2.0), (0.25, 2.0))),
]
MODEL = model(
    1, [("quantity", False, 1.0), ("city", True, None), ("retired", False, 7.0)], TREES
)


def test_drift_for_numeric_and_categorical_features(spark):
    def make_features_df(*rows):
        records = [
            dict(zip(("quantity", "city", "rain_mm", "lpi"), row)) for row in rows
        ]
        return small_table(spark, records, schemas.ENRICHED_LINES.toDDL())

    baseline_df = make_features_df(
        (1, "a", 0.0, 1), (2, "a", 0.0, 1), (2, "b", 0.0, 1), (4, "A", 0.0, 1)
    )
    current_df = make_features_df(
        (3, "a", -0.0), (4, "c", 0.0), (5, "c", 0.0), (0, "b", 0.0), (None, "b", 0.0)
    )
    drift = index_by_key(compute_feature_drift(baseline_df, current_df), "feature")
    assert drift.keys() == set(schemas.FEATURES)
    assert drift["quantity"][1:] == (False, 0.5, 2)
    assert drift["city"][1:] == (True, pytest.approx((0.3 + 0.15 + 0.25 + 0.4) / 2), 2)
    assert (drift["rain_mm"][2:], drift["lpi"][2:]) == ((0.0, 0), (None, None))
