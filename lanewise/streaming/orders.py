"""Streaming jobs for incoming order lines. The stores and other lookup tables are static."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.operators import geocode_store
from lanewise.operators.enrichment import label_independently, with_calendar
from lanewise.operators.joins import anti_join
from lanewise.operators.profit_reports import daily_market_profit
from lanewise.session import run_concurrently
from lanewise.sources.scratch import materialize
from lanewise.streaming.job import StreamingJob


class LabelOrders(StreamingJob):
    """Appends the penalties and label for each order line."""

    schema = schemas.ORDER_LINES
    result_name = "labelled_lines"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop(
            "order_id", "payment_type", "segment", "department", "remark"
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        detail_cols = ["line_id", "country", "distance_km", "temp_c", "rain_mm"]
        labelled_df = label_independently(batch_df, self.tables)
        self.result.append(
            labelled_df.select(*detail_cols, *schemas.PROFIT_FIGURES), tag
        )


class DailyMarketProfit(StreamingJob):
    """Incrementally updates daily totals per market. Quarantines undated rows in `undated_lines`."""

    schema = schemas.ORDER_LINES
    result_name = "daily_market_profit"
    result_key = ("order_date", "market")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        undated_df = (
            with_calendar(batch_df)
            .filter("ordered_at IS NULL")
            .selectExpr(*batch_df.columns)
        )
        quarantine = partial(self.table("undated_lines").append, undated_df, tag)
        run_concurrently(
            self.tables.spark, [quarantine, partial(self._add_to_days, batch_df, tag)]
        )

    def _add_to_days(self, batch_df: DataFrame, tag: str) -> None:
        key_cols = list(self.result_key)
        daily_df = daily_market_profit(label_independently(batch_df, self.tables))
        if self.result.exists():
            daily_df = materialize(daily_df, "changed-days")
            existing_df = self.result.read().join(daily_df, key_cols, "left_semi")
            sum_exprs = [
                F.sum(name).alias(name)
                for name in daily_df.columns
                if name not in key_cols
            ]
            daily_df = (
                daily_df.unionByName(existing_df).groupBy(*key_cols).agg(*sum_exprs)
            )
        self.result.upsert(daily_df, tag)


class GeocodeQueue(StreamingJob):
    """Enqueues places without a resolved geocode, deduplicated across batches."""

    schema = schemas.ORDER_LINES
    result_name = "geocode_queue"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("city", "country")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        tables = self.tables
        places_df = geocode_store.extract_order_places(batch_df, tables.country_names)
        backlog_df = geocode_store.find_backlog(
            places_df, tables.geocode_store, tables.geo_areas
        )
        if self.result.exists():
            backlog_df = materialize(backlog_df, "wanted-places")
            backlog_df = anti_join(backlog_df, self.result.read(), schemas.PLACE_KEY)
        self.result.append(backlog_df.select(*schemas.PLACE_KEY, "reason"), tag)
