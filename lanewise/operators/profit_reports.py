"""Profitability reports over the order lines in `Enrichment.labelled`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.functions.pricing import profit_label
from lanewise.functions.text import city_key, null_to_unknown
from lanewise.operators.economics import adjusted_profit_at
from lanewise.operators.enrichment import with_profit
from lanewise.sources.tables import Tables

FUEL_PRICES = range(30, 121, 10)


def class_balance(labelled: DataFrame) -> DataFrame:
    """Count lines and null adjusted profits per label. Both labels are always included."""

    def summarize_label(label: int) -> Column:
        has_label = F.col("label") == label
        return F.struct(
            F.lit(label).alias("label"),
            F.count_if(has_label).alias("line_count"),
            F.try_divide(F.count_if(has_label), F.count("*")).alias("line_share"),
            F.count_if(has_label & F.col("adjusted_profit").isNull()).alias(
                "undecided_count"
            ),
        )

    return labelled.agg(
        F.array(summarize_label(0), summarize_label(1)).alias("labels")
    ).select(F.inline("labels"))


def market_mode_profitability(labelled: DataFrame) -> DataFrame:
    """Compute profitable share, mean penalties and adjusted profit by market and shipping mode."""
    return labelled.groupBy(
        _fill_unknown("market"), _fill_unknown("shipping_mode")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("label").alias("profitable_count"),
        F.avg("label").alias("profitable_share"),
        F.avg("distance_penalty").alias("mean_distance_penalty"),
        F.avg("weather_penalty").alias("mean_weather_penalty"),
        F.avg("tariff_penalty").alias("mean_tariff_penalty"),
        F.sum("adjusted_profit").alias("total_adjusted_profit"),
    )


def hidden_losses(labelled: DataFrame) -> DataFrame:
    """Aggregate booked profits that penalties turn into losses, by country and largest penalty."""
    distance = F.col("distance_penalty")
    weather = F.col("weather_penalty")
    tariff = F.col("tariff_penalty")
    main_cause = (
        F.when(distance >= F.greatest(weather, tariff), "distance")
        .when(weather >= tariff, "weather")
        .otherwise("tariff")
    )
    is_hidden_loss = (F.col("order_profit") >= 0) & (F.col("adjusted_profit") < 0)
    # Group all other lines under a null cause so the same pass also yields the country total.
    causes_df = labelled.groupBy(
        "country", F.when(is_hidden_loss, main_cause).alias("main_cause")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("order_profit").alias("booked_profit"),
        F.sum("adjusted_profit").alias("adjusted_profit"),
    )
    country_line_count = F.sum("line_count").over(Window.partitionBy("country"))
    shares_df = causes_df.withColumn(
        "country_share", F.col("line_count") / country_line_count
    )
    return shares_df.filter("main_cause IS NOT NULL")


def order_profitability(labelled: DataFrame) -> DataFrame:
    """Compute each order's booked profit, adjusted profit and total loss on unprofitable lines.

    Lines with a null adjusted profit are excluded from the sums and counted in `undecided_count`.
    Lines with a null `order_id` are aggregated into a single row.
    """
    profit = F.col("adjusted_profit")
    return labelled.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(profit < 0).alias("losing_count"),
        F.count_if(profit.isNull()).alias("undecided_count"),
        F.sum(F.when(profit.isNotNull(), F.col("order_profit"))).alias("booked_profit"),
        F.sum(profit).alias("adjusted_profit"),
        F.sum(F.when(profit < 0, -profit).otherwise(0.0)).alias("lost_on_losing_lines"),
    )


def worst_lanes(labelled: DataFrame, per_country: int = 10) -> DataFrame:
    """Return the warehouse-to-city lanes with the largest total loss in each country."""
    lane_cols = ["city_key", "origin_lat", "origin_lon"]
    has_adjusted_profit = F.col("adjusted_profit").isNotNull()
    lanes_df = (
        labelled.withColumn("city_key", city_key("city"))
        .dropna(subset=lane_cols)
        .groupBy("country", *lane_cols)
        .agg(
            F.count("adjusted_profit").alias("line_count"),
            F.sum("adjusted_profit").alias("total_adjusted_profit"),
            F.sum(F.when(has_adjusted_profit, F.col("total_penalty"))).alias(
                "total_penalty"
            ),
        )
    )
    # Spark pushes the rank limit below the shuffle, so no task sorts an entire country.
    loss_window = Window.partitionBy("country").orderBy(
        "total_adjusted_profit", *lane_cols
    )
    rank = F.row_number().over(loss_window)
    return (
        lanes_df.filter("total_adjusted_profit < 0")
        .select("country", rank.alias("lane_rank"), *lanes_df.columns[1:])
        .filter(F.col("lane_rank") <= per_country)
    )


def monthly_profit_trend(labelled: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compute each market's profitability per calendar month and over a trailing window."""
    month_start = F.trunc("order_date", "month").alias("month_start")
    monthly_df = labelled.groupBy(_fill_unknown("market"), month_start).agg(
        F.count("order_date").alias("line_count"),
        F.sum("label").alias("profitable"),
        F.sum("adjusted_profit").alias("total_adjusted_profit"),
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    window = Window.partitionBy("market").orderBy(month_index)
    window = window.rangeBetween(1 - trailing_months, 0)
    trailing_share = F.sum("profitable").over(window) / F.sum("line_count").over(window)
    return monthly_df.filter("line_count > 0").select(
        "market",
        "month_start",
        "line_count",
        (F.col("profitable") / F.col("line_count")).alias("profitable_share"),
        "total_adjusted_profit",
        trailing_share.alias("trailing_share"),
    )


def daily_market_profit(labelled: DataFrame) -> DataFrame:
    """Compute additive line, loss, penalty and adjusted profit totals by order date and market."""
    daily_df = labelled.groupBy("order_date", _fill_unknown("market")).agg(
        F.count("order_date").alias("line_count"),
        F.count_if(F.col("label") == 0).alias("loss_count"),
        F.sum("total_penalty").alias("total_penalty"),
        F.sum("adjusted_profit").alias("total_adjusted_profit"),
    )
    return daily_df.filter("line_count > 0")


def fuel_price_sensitivity(
    labelled: DataFrame, prices: Sequence[int] = FUEL_PRICES
) -> DataFrame:
    """Count profitable lines and label changes per shipping mode at each simulated fuel price."""
    repriced_df = labelled.withColumn(
        "fuel_price", F.explode(F.lit(list(prices)))
    ).withColumn(
        "adjusted_profit",
        adjusted_profit_at(F.col("fuel_price"), F.col("ship_multiplier")),
    )
    new_label = profit_label(F.col("adjusted_profit"))
    return repriced_df.groupBy(_fill_unknown("shipping_mode"), "fuel_price").agg(
        F.count("*").alias("line_count"),
        F.sum(new_label).alias("profitable_count"),
        F.count_if(new_label < F.col("label")).alias("lost_count"),
        F.count_if(new_label > F.col("label")).alias("gained_count"),
        F.sum("adjusted_profit").alias("total_adjusted_profit"),
    )


def fastest_profitable_mode(labelled: DataFrame) -> DataFrame:
    """Find each line's fastest shipping mode that breaks even, and flag losses it would avoid."""

    def option_if_profitable(mode: str, multiplier: float) -> Column:
        profit = adjusted_profit_at(F.col("fuel_price"), F.lit(multiplier))
        option = F.struct(
            F.lit(mode).alias("best_mode"), profit.alias("best_adjusted_profit")
        )
        return F.when(profit >= 0, option)

    options = [
        option_if_profitable(mode, multiplier)
        for mode, multiplier in rules.SHIPPING_MODES.items()
    ]
    avoids_loss = (F.col("label") == 0) & F.col("best").isNotNull()
    return labelled.withColumn("best", F.coalesce(*options)).select(
        "line_id", "best.*", avoids_loss.alias("rescued")
    )


def relabel_by_order_year(labelled: DataFrame, tables: Tables) -> DataFrame:
    """Reprice each line using its order year and flag the labels that change."""
    order_year = F.coalesce(F.year("order_date"), F.lit(rules.HISTORY_YEAR))
    unpriced_df = labelled.withColumns(
        {"economic_year": order_year, "usual_label": F.col("label")}
    )
    unpriced_df = unpriced_df.drop("fuel_price", *rules.CountryStats._fields)
    return with_profit(unpriced_df, tables, F.col("economic_year")).select(
        "line_id",
        "economic_year",
        "fuel_price",
        "adjusted_profit",
        "label",
        (F.col("label") != F.col("usual_label")).alias("label_changed"),
    )


def _fill_unknown(column: str) -> Column:
    return null_to_unknown(column).alias(column)
