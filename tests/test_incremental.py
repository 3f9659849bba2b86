import pyarrow as pa
from pyspark.sql import functions as F

from lanewise.plans.incremental import IncrementalEnrichment
from lanewise.queries.sql import load_statements
from lanewise.sources.tables import Tables
from tests.builders import make_line
from tests.comparison import assert_same_rows, run_sql
from tests.stopping import stopped_at

ENRICH_ORDERS_SQL = load_statements()["enrich_orders"]


def test_each_incremental_load_matches_full_refresh(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    job = IncrementalEnrichment(tables, str(tmp_path))
    received = []
    for predicate in ["line_id > 1500", "line_id < 0", "line_id BETWEEN 0 AND 1500"]:
        load_df = tables.order_lines.filter(predicate)
        received.append(load_df.toArrow())
        expected = run_sql(
            ENRICH_ORDERS_SQL, odd_dir, order_lines=pa.concat_tables(received)
        )
        assert_same_rows(job.apply({predicate: load_df}), expected)


def test_interrupted_load_resumes_and_writes_only_new_or_stale_lines(
    make_tables, tmp_path
):
    somalia = {"country": "Somalia", "city": "Baraawe", "market": "Africa"}
    tables = make_tables(
        order_lines=[
            make_line(1),
            make_line(2, unit_price=None),
            make_line(3, **somalia, region="East Africa"),
            make_line(4, quantity=None),
            *(
                make_line(line_id, **somalia, region="Nowhere", unit_price=9.0)
                for line_id in (5, 6, 7)
            ),
        ],
        geocode_store=[],
        weather_store=[],
    )
    is_early = F.col("line_id") < 5
    lines_df = tables.order_lines
    loads = {"early": lines_df.filter(is_early), "late": lines_df.filter(~is_early)}
    job = IncrementalEnrichment(tables, str(tmp_path))
    initial_df = job.apply({"early": loads["early"]})

    with stopped_at("enriched", after_commit=False):
        job.apply(loads)
    assert job.finished_loads() == ["early"]
    assert_same_rows(job.enriched.read(), initial_df)

    restarted_job = IncrementalEnrichment(tables, str(tmp_path))
    final_df = restarted_job.apply(
        {"early": loads["early"], "late, sent again": loads["late"]}
    )
    assert restarted_job.finished_loads() == ["early", "late", "late, sent again"]
    assert_same_rows(final_df, run_sql(ENRICH_ORDERS_SQL, tables.folder))
    assert {row.line_id for row in job.enriched.written_as("late").collect()} == {
        2,
        3,
        5,
        6,
        7,
    }
    assert job.enriched.written_as("late, sent again").count() == 0
