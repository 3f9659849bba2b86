"""Enrichment pipeline that transforms raw order lines into the labelled training table."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import rules, schemas
from lanewise.functions.calendar import calendar_features, parse_order_time
from lanewise.functions.text import null_to_unknown
from lanewise.operators import economics
from lanewise.operators.destinations import (
    DirectLookup,
    attach_destinations,
    count_destinations,
    build_destination_lookup,
    build_direct_lookup,
    resolve_destinations,
    resolve_independently,
    with_route,
)
from lanewise.operators.joins import SkewSpec
from lanewise.operators.layout import repartition_if_small
from lanewise.operators.medians import (
    Medians,
    count_values,
    exact_medians,
    impute_missing,
    medians_from_counts,
)
from lanewise.operators.weather import point_keys, with_weather
from lanewise.operators.weather_store import aggregate_place_days
from lanewise.session import run_concurrently
from lanewise.sources.tables import Tables


class Enrichment:
    """Enrichment stages for `tables.order_lines`. Each keeps one row per line and adds columns.

    The destination lookup and the medians depend on the full dataset and are computed once, on
    first use. The stages themselves are lazy query plans over a scan of the lines, so only the
    columns a caller selects are computed.

    `year` is the economic year, either a constant or a column expression. `destinations`
    overrides the table that would otherwise be resolved from the lines.
    """

    def __init__(
        self,
        tables: Tables,
        year: int | Column = rules.HISTORY_YEAR,
        *,
        destinations: DataFrame | None = None,
        origin_zone: str = rules.ORIGIN_ZONE,
    ):
        self.tables = tables
        self.year = year
        self.origin_zone = origin_zone
        if destinations is not None:
            self.destinations = destinations

    @cached_property
    def destinations(self) -> DataFrame:
        return build_destinations(self.tables)

    @cached_property
    def medians(self) -> Medians:
        compute_raw_medians = partial(
            exact_medians, self.tables.order_lines, schemas.RAW_NUMERIC_FEATURES
        )
        lat_median, raw_medians = run_concurrently(
            self.tables.spark, [self._latitude_median, compute_raw_medians]
        )
        return raw_medians | lat_median

    @cached_property
    def routed(self) -> DataFrame:
        """The lines with calendar features, canonical country, destination and distance."""
        return self._route(self.tables.order_lines)

    @cached_property
    def place_days(self) -> DataFrame:
        """The weather lookup keys used by the lines, each with its `line_count`.

        Lines are pre-aggregated by destination and day, so only the counts are joined.
        """
        dated_lines = with_calendar(self.tables.order_lines)
        daily_counts = dated_lines.groupBy(
            "city", "country", "region", "market", "order_date"
        ).count()
        # Use the order date in place of a line ID to spread a skewed destination across tasks.
        routed = attach_destinations(
            daily_counts, self.destinations, row_id="order_date"
        )
        return aggregate_place_days(routed.withColumnRenamed("count", "line_count"))

    @cached_property
    def weather_skew(self) -> SkewSpec:
        """The skew spec for the weather join, based on line counts per lookup point."""
        if self._direct:
            grouped_by_point = self.routed.withColumns(point_keys()).groupBy(
                "lat_e4", "lon_e4"
            )
            key_counts = grouped_by_point.agg(F.count("*").alias("line_count"))
            return SkewSpec("line_id", key_counts, self._direct.line_count)
        key_counts = self.destinations.withColumns(point_keys()).select(
            "lat_e4", "lon_e4", "line_count"
        )
        return SkewSpec("line_id", key_counts)

    @cached_property
    def with_weather(self) -> DataFrame:
        """`routed`, plus the weather at the destination on the order date."""
        return self._add_weather(self.routed)

    @cached_property
    def labelled(self) -> DataFrame:
        """`with_weather`, plus economics, penalties, adjusted profit and label; no imputation."""
        return self._label(self.with_weather)

    def enriched(self, *, impute: bool = True, keep: Sequence[str] = ()) -> DataFrame:
        """Build the training table: `line_id`, features, `label` and the SQL expressions in `keep`.

        If `impute` is False, numeric nulls are left to be imputed later from the training split.
        """
        medians = self.medians if impute else {}
        lines = repartition_if_small(self.tables.order_lines, "line_id")
        return build_training_table(
            self._label(self._add_weather(self._route(lines))), medians, keep
        )

    def label_located(self, lines: DataFrame) -> DataFrame:
        """Compute `labelled` for lines that already have calendar features and coordinates."""
        return self._label(with_route(self._add_weather(lines)))

    @cached_property
    def _direct(self) -> DirectLookup | None:
        """The direct lookup, if any. Skipped once `destinations` exists, as it saves no work."""
        return (
            None if "destinations" in vars(self) else build_direct_lookup(self.tables)
        )

    @cached_property
    def _locate(self) -> Callable[[DataFrame], DataFrame]:
        if self._direct:
            return self._direct.locate
        return build_destination_lookup(self.destinations, self.tables)

    def _latitude_median(self) -> dict[str, float]:
        if self._direct:
            return medians_from_counts(count_values(self.routed, ["dest_lat_abs"]))
        return latitude_median(self.destinations)

    def _route(self, lines: DataFrame) -> DataFrame:
        return with_route(with_calendar(self._locate(lines)))

    def _add_weather(self, lines: DataFrame) -> DataFrame:
        return with_weather(lines, self.tables.weather_store, self.weather_skew)

    def _label(self, lines: DataFrame) -> DataFrame:
        return with_profit(lines, self.tables, self.year, self.origin_zone)


def build_destinations(tables: Tables) -> DataFrame:
    """Count and resolve every destination in the order lines."""
    return resolve_destinations(count_destinations(tables.order_lines), tables)


def label_independently(lines: DataFrame, tables: Tables) -> DataFrame:
    """Like `Enrichment.labelled`, but each line is geocoded independently of the others."""
    destinations = resolve_independently(count_destinations(lines), tables)
    return Enrichment(
        tables.replace(order_lines=lines), destinations=destinations
    ).labelled


def with_calendar(lines: DataFrame) -> DataFrame:
    """Parse `order_time` into `ordered_at` and `order_date`, and add the calendar features."""
    return with_order_date(lines.withColumn("ordered_at", _ordered_at()), "ordered_at")


def with_order_date(rows: DataFrame, moment: str) -> DataFrame:
    """Derive `order_date` and its calendar features from the date or timestamp column `moment`."""
    return rows.withColumns(_calendar_columns(moment))


def with_profit(
    lines: DataFrame,
    tables: Tables,
    year: int | Column,
    origin_zone: str = rules.ORIGIN_ZONE,
) -> DataFrame:
    """Add economics, penalties and the label for `year`. Requires route and weather columns."""
    lines = economics.with_country_stats(lines, tables.country_stats, year)
    lines = economics.with_fuel_price(lines, tables, year)
    lines = economics.with_freight_features(lines)
    return economics.with_label(
        economics.with_penalties(lines, origin_zone=origin_zone)
    )


def latitude_median(destinations: DataFrame) -> dict[str, float]:
    """Compute the lines' median `dest_lat_abs` from `destinations`, weighted by `line_count`."""
    latitudes = destinations.select(
        F.abs("dest_lat").alias("dest_lat_abs"), "line_count"
    )
    return medians_from_counts(
        count_values(latitudes, ["dest_lat_abs"], weight="line_count")
    )


def build_training_table(
    labelled: DataFrame, medians: Medians, keep: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values and drop profit, item total and penalties to prevent target leakage."""
    imputed = impute_missing(labelled, schemas.IMPUTED_FEATURES, medians)
    text_filled = imputed.withColumns(
        {name: null_to_unknown(name) for name in schemas.TEXT_FEATURES}
    )
    return text_filled.selectExpr(*schemas.ENRICHED_LINES.names, *keep)


@cache
def _ordered_at() -> Column:
    return parse_order_time(F.col("order_time"))


@cache
def _calendar_columns(moment: str) -> dict[str, Column]:
    order_date = F.col(moment).cast("date")
    return {"order_date": order_date, **calendar_features(order_date)}
