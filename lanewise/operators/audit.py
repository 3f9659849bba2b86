"""Data quality checks on an order export: rule violations, fallback coverage and lookup demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lanewise import rules
from lanewise.functions.calendar import parse_order_time
from lanewise.functions.numbers import nan_to_null
from lanewise.functions.text import city_key, null_to_unknown
from lanewise.operators.countries import with_line_country
from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.operators.layout import repartition_if_small
from lanewise.schemas import ORDER_LINES
from lanewise.sources.scratch import materialize

_NULL_CHECK_EXEMPT_COLUMNS = ("line_id", "order_id", "remark")
# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15


def audit_lines(lines: DataFrame, country_names: DataFrame) -> DataFrame:
    """Return the count, share and lowest `line_id` of the lines that violate each rule."""
    resolved_lines = with_line_country(
        repartition_if_small(lines, "line_id").withColumn(
            "written_country", F.col("country")
        ),
        country_names,
    )
    checks = _rule_violations()
    violated_rules = F.array(
        F.lit("any_line"), *(F.when(cond, rule) for rule, cond in checks.items())
    )
    violations = (
        resolved_lines.select("line_id", F.explode(violated_rules).alias("rule"))
        .filter("rule IS NOT NULL")
        .unionByName(
            find_duplicate_lines(lines).withColumn("rule", F.lit("repeated_line"))
        )
    )
    stats_struct = F.struct(
        F.count("*").alias("lines"), F.min("line_id").alias("first")
    )
    stats_by_rule = violations.groupBy("rule").agg(stats_struct.alias("tally"))
    stats_map = stats_by_rule.selectExpr(
        "map_from_entries(collect_list(struct(rule, tally))) AS tallies"
    )
    rule_stats = F.try_element_at("tallies", F.col("rule"))
    line_count = F.coalesce(rule_stats["lines"], F.lit(0))
    total_lines = F.try_element_at("tallies", F.lit("any_line"))["lines"]
    return stats_map.withColumn(
        "rule", F.explode(F.lit([*checks, "repeated_line"]))
    ).select(
        "rule",
        line_count.alias("line_count"),
        F.try_divide(line_count, total_lines).alias("line_share"),
        rule_stats["first"].alias("first_line_id"),
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the `line_id` of every line that duplicates an earlier one in all other columns.

    Lines are compared by a SHA-256 digest of their whole content, so long remarks are read in full
    but never shuffled.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    content_cols = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in lines.dtypes
        if name != "line_id"
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content_cols)), 256))
    digests = repartition_if_small(lines, "line_id").select(
        "line_id", digest.alias("digest")
    )
    digests = materialize(digests, "line-digests")
    digest_groups = digests.groupBy("digest").agg(
        F.min("line_id").alias("original"), F.count("*").alias("line_count")
    )
    duplicate_groups = materialize(
        digest_groups.filter("line_count > 1"), "repeated-digests"
    )
    joined = lookup(
        digests, duplicate_groups, same_names("digest"), skew=SkewSpec("line_id")
    )
    return joined.filter("line_id > original").select("line_id")


def fallback_coverage(
    lines_with_weather: DataFrame, country_stats: DataFrame
) -> DataFrame:
    """Count lines and cities by country, coordinate source and weather source."""
    group_cols = ["country", "coord_source", "weather_source"]
    cities = lines_with_weather.groupBy(
        *group_cols, city_key("city").alias("city_key")
    ).count()
    coverage = cities.groupBy(*group_cols).agg(
        F.sum("count").alias("line_count"), F.count("city_key").alias("city_count")
    )
    year_stats = country_stats.filter(F.col("stats_year") == rules.HISTORY_YEAR)
    country_total = F.sum("line_count").over(Window.partitionBy("country"))
    return lookup(
        coverage, year_stats.select("country", "stats_year"), same_names("country")
    ).select(
        *coverage.columns,
        (F.col("line_count") / country_total).alias("country_share"),
        F.col("stats_year").isNotNull().alias("has_stats"),
    )


def estimate_lookup_demand(lines: DataFrame, country_names: DataFrame) -> DataFrame:
    """Estimate distinct places and place-days, per market and overall, in a single pass.

    Only fixed-size sketches are shuffled, and the overall row merges the per-market sketches.
    """
    lookup_keys = with_line_country(
        repartition_if_small(lines, "line_id"), country_names
    ).select(
        null_to_unknown("market").alias("market"),
        "country",
        city_key("city").alias("city_key"),
        parse_order_time(F.col("order_time")).cast("date").alias("day"),
    )
    has_place = F.col("city_key").isNotNull()
    has_day = F.col("day").isNotNull()
    place_hash = F.when(has_place, F.xxhash64("city_key", "country"))
    place_day_hash = F.when(
        has_place & has_day, F.xxhash64("city_key", "country", "day")
    )
    sketches = lookup_keys.groupBy("market").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg(place_hash, _SKETCH_BITS).alias("places"),
        F.hll_sketch_agg(place_day_hash, _SKETCH_BITS).alias("place_days"),
    )
    totals = [
        F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("places")).alias("place_count"),
        F.hll_sketch_estimate(F.hll_union_agg("place_days")).alias("place_day_count"),
    ]
    sketches = materialize(sketches, "demand-sketches")
    overall = sketches.agg(*totals).selectExpr("'all' AS scope", "'' AS market", "*")
    return (
        sketches.groupBy(F.lit("market").alias("scope"), "market")
        .agg(*totals)
        .union(overall)
    )


def _rule_violations() -> dict[str, Column]:
    """Map each row-level rule to its violation condition.

    A missing value violates only its `missing_` rule.
    """
    cols = {
        field.name: (
            nan_to_null(field.name)
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        for field in ORDER_LINES
        if field.name not in _NULL_CHECK_EXEMPT_COLUMNS
    }
    cols["country"] = F.col("written_country")
    unparseable_time = parse_order_time(cols["order_time"]).isNull()
    return {
        **{f"missing_{name}": column.isNull() for name, column in cols.items()},
        "bad_order_time": cols["order_time"].isNotNull() & unparseable_time,
        "unknown_country": cols["country"].isNotNull()
        & (F.col("matched_by") == "none"),
        "unknown_shipping_mode": ~cols["shipping_mode"].isin(*rules.SHIPPING_MODES),
        "bad_quantity": cols["quantity"] < 1,
        "bad_unit_price": cols["unit_price"] < rules.MIN_UNIT_PRICE,
        "bad_discount_rate": ~cols["discount_rate"].between(0, 1),
        "bad_origin": (F.abs(cols["origin_lat"]) > 90)
        | (F.abs(cols["origin_lon"]) > 180),
    }
