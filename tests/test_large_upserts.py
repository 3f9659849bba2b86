"""Tests for loads and upserts that are too large to broadcast and overlap few existing keys."""

from lanewise.operators.joins import anti_join
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.scratch import materialize
from lanewise.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, settings
from tests.work import stages_of, sum_stage_metric

BROADCAST_LIMITS_CONF = {
    BROADCAST_BYTES: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ROW_BYTES = 512


def make_wide_rows(spark, start, end):
    hash_exprs = ", ".join(f"sha2(concat(id, '-{start}-{i}'), 512)" for i in range(4))
    return spark.range(start, end, 1, 2).selectExpr(
        "if(id % 1000 = 5, NULL, id) AS key", f"concat({hash_exprs}) AS value"
    )


def test_reading_large_upserts_shuffles_keys_instead_of_full_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), key=["key"])
    for start in (0, 1990, 3980):
        table.upsert(make_wide_rows(spark, start, start + 2000))
    with settings(spark, BROADCAST_LIMITS_CONF), stages_of(spark) as stages:
        actual = table.read().toArrow()
    assert sum_stage_metric(stages, "shuffled_bytes") < 6000 * ROW_BYTES / 5
    assert_same_rows(actual, table.read())


def test_anti_join_with_few_matches_does_not_shuffle_full_load(spark):
    existing_df, load_df = (
        materialize(make_wide_rows(spark, n, n + 2000), "rows") for n in (0, 1990)
    )
    with settings(spark, BROADCAST_LIMITS_CONF), stages_of(spark) as stages:
        new_rows = anti_join(load_df, existing_df, ["key"]).toArrow()
    assert sum_stage_metric(stages, "shuffled_bytes") < 2000 * ROW_BYTES / 5
    assert_same_rows(new_rows, load_df.filter("key IS NULL OR key >= 2000"))
