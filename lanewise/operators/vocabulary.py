"""Ordinal encoding for categorical features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.text import null_to_unknown
from lanewise.operators.joins import SkewSpec, lookup
from lanewise.operators.layout import fits_broadcast
from lanewise.operators.running_totals import running_totals
from lanewise.sources.scratch import materialize


def unpivot_levels(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to (`feature`, `level_text`), keeping `id_cols`. Nulls become `Unknown`."""
    filled_df = df.select(
        *id_cols, *(null_to_unknown(name).alias(name) for name in features)
    )
    return filled_df.unpivot(list(id_cols), list(features), "feature", "level_text")


def count_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the frequency of each level as (`feature`, `level_text`, `line_count`)."""
    grouped = unpivot_levels(df, features).groupBy("feature", "level_text")
    return grouped.agg(F.count("*").alias("line_count"))


def build_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each level a zero-based `code` in code point order, with no cardinality limit."""
    counts_df = count_levels(df, features)
    ranked_df = running_totals(
        counts_df, ["feature"], "level_text", {"levels": F.lit(1)}
    )
    code = (F.col("levels_so_far") - 1).cast("int")
    return ranked_df.select("feature", "level_text", code.alias("code"), "line_count")


def encode(df: DataFrame, vocabulary: DataFrame, features: Sequence[str]) -> DataFrame:
    """Encode order line features using a materialized vocabulary. Unseen levels become null."""
    feature_cols = dict(zip(features, features))
    return with_level_values(df, vocabulary, F.col("code"), feature_cols, "line_id")


def with_level_values(
    df: DataFrame,
    levels_df: DataFrame,
    value: Column,
    feature_cols: Mapping[str, str],
    row_id: str,
) -> DataFrame:
    """Replace each level with its `value`. `feature_cols` maps feature names to column names.

    `levels_df` is materialized `count_levels` output with extra columns from which `value` is
    computed. Those columns are null for unseen levels.
    """
    can_broadcast = fits_broadcast(levels_df)
    for name, column in feature_cols.items():
        feature_levels = levels_df.filter(F.col("feature") == name)
        if not can_broadcast:
            # Size each feature separately so low-cardinality features can still be broadcast.
            feature_levels = materialize(feature_levels, f"{name}-levels")
        skew = SkewSpec(row_id, feature_levels.select("level_text", "line_count"))
        lookup_df = feature_levels.drop("feature", "line_count")
        df = lookup(df, lookup_df, {"level_text": null_to_unknown(column)}, skew=skew)
        df = df.withColumn(column, value).drop(*lookup_df.columns)
    return df
