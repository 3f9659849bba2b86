"""Many-to-one lookup joins used by every enrichment step."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.layout import fits_broadcast
from lanewise.session import broadcast_bytes, shuffle_partitions
from lanewise.sources.files import estimate_size_bytes
from lanewise.sources.scratch import materialize, materialize_with_metrics

# Keep salt buckets much smaller than a partition, since several may hash to the same partition.
PIECES_PER_PARTITION = 4
_TYPICAL_ENTRY_BYTES = 32
# Leave headroom, since a subset of a table compresses less well than the full table.
_BROADCAST_FILL_RATIO = 0.75
# Approximate memory per on-disk byte for a numeric broadcast table, mostly row keys and hashing
# overhead. Array-packed time series get the same memory budget.
_MEMORY_PER_STORED_BYTE = 12
_MEMORY_PER_SERIES = 140
_MEMORY_PER_DAY = 4
_MEMORY_PER_NUMBER = 8
_MEMORY_PER_ENTRY = 200
# Safety margin of three standard errors of `approx_count_distinct`.
_ESTIMATE_MARGIN = 1.15

JoinKeys = Mapping[str, Column]


@dataclass(frozen=True)
class SkewSpec:
    """Salting configuration for a join where a few hot keys may account for most rows.

    `row_id` is a high-cardinality column used to derive a deterministic salt, so a retried task
    sends each row to the same partition. `load` holds key frequencies: some or all of the lookup
    table's key columns plus `line_count`. If it is omitted, the rows are counted first. It affects
    only the plan, never the result. If `row_count` (the sum of `line_count`) is provided, an
    expensive `load` is evaluated only when per-key counts are needed.
    """

    row_id: str
    load: DataFrame | None = None
    row_count: int | None = None


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    *,
    null_is_key: bool = False,
    skew: SkewSpec | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Left join the non-key columns of `lookup_df` onto `df`.

    `on` maps each key column of `lookup_df` to an expression on `df`. Keys must be unique in
    `lookup_df`. The lookup table is broadcast if it is small on disk and shuffled otherwise. With
    `skew`, large inputs have their hot keys salted for that shuffle, while small inputs such as
    micro-batches avoid it by first filtering the lookup table to the keys they need. Set
    `broadcast` to skip the on-disk size check for a table that has passed `fits_memory`.
    """
    if broadcast:
        return _join(df, F.broadcast(lookup_df), on, null_is_key)
    if skew and not fits_broadcast(lookup_df):
        keys_df = df.select(*(expr.alias(name) for name, expr in on.items()))
        key_counts = (
            keys_df.withColumn("line_count", F.lit(1))
            if skew.load is None
            else skew.load
        )
        if row_count := _count_rows_if_large(key_counts, skew.row_count):
            hot_keys = _find_hot_keys(key_counts, row_count)
            return _salted_join(df, lookup_df, on, null_is_key, skew.row_id, hot_keys)
        distinct_keys = _with_join_hint(materialize(keys_df.distinct(), "wanted-keys"))
        filtered_lookup = _join(
            lookup_df, distinct_keys, same_names(*on), null_is_key, "left_semi"
        )
        lookup_df = materialize(filtered_lookup, "wanted-entries")
    return _join(df, _with_join_hint(lookup_df), on, null_is_key)


def lookup_by_frequency(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Run `lookup` against a materialized table whose `line_count` holds each key's frequency.

    If the table is too large to broadcast, only its most frequent keys are broadcast, and only the
    rows that do not match them are shuffled. This reads `df` twice, so it should be a plain scan.
    The join is null-safe.
    """
    on = same_names(*key_cols)
    entries = lookup_df.drop("line_count")
    size_bytes = estimate_size_bytes(entries)
    limit = broadcast_bytes(lookup_df.sparkSession)
    if 0 < limit < size_bytes:
        cutoff = F.percentile_approx(
            "line_count", 1 - _BROADCAST_FILL_RATIO * limit / size_bytes
        )
        is_hot = F.col("line_count") > (lookup_df.agg(cutoff).first()[0] or 0)
        hot_lookup = materialize(
            lookup_df.filter(is_hot).drop("line_count"), "busy-entries"
        )
        if fits_broadcast(hot_lookup):
            matched_df = _join(df, F.broadcast(hot_lookup), on, True, "inner")
            unmatched_df = _join(df, F.broadcast(hot_lookup), on, True, "left_anti")
            # The hot keys are already handled, so the remaining keys need no salting.
            cold_lookup = lookup_df.filter(~is_hot).drop("line_count")
            return matched_df.unionByName(
                lookup(unmatched_df, cold_lookup, on, null_is_key=True)
            )
    skew = SkewSpec(row_id, lookup_df.select(*key_cols, "line_count"))
    return lookup(df, entries, on, null_is_key=True, skew=skew)


def lookup_daily(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    date_col: str,
    skew: SkewSpec | None = None,
) -> DataFrame:
    """Run `lookup` against a numeric table keyed by `date_col` and the place key of `skew.load`.

    Packing each place's time series into one row of arrays fits far more days in a broadcast. If
    the table is still too large, the places with the most input rows per byte are broadcast, and
    only the remaining rows are shuffled.
    """
    limit = broadcast_bytes(lookup_df.sparkSession) * _MEMORY_PER_STORED_BYTE
    key_counts = skew and skew.load
    can_pack = key_counts is not None and limit and not fits_broadcast(lookup_df)
    if not (can_pack and _count_rows_if_large(key_counts, skew.row_count)):
        return lookup(df, lookup_df, on, skew=skew)
    place_keys = {name: expr for name, expr in on.items() if name != date_col}
    value_cols = lookup_df.drop(*on).columns

    def join_packed_series(entries: DataFrame, how: str) -> DataFrame:
        series_df = F.broadcast(
            _pack_into_arrays(entries, list(place_keys), [date_col, *value_cols])
        )
        joined_df = _join(df, series_df, place_keys, True, how)
        joined_df = joined_df.withColumn(
            "_at", F.array_position(f"_all_{date_col}", on[date_col]).cast("int") - 1
        )
        values = (F.get(f"_all_{name}", "_at").alias(name) for name in value_cols)
        return joined_df.select(*df.columns, *values)

    lookup_df = lookup_df.dropna(subset=list(on))
    place_stats = _compute_place_load(
        lookup_df,
        key_counts,
        _MEMORY_PER_DAY + _MEMORY_PER_NUMBER * len(value_cols),
        limit,
    )
    if place_stats is None:
        return join_packed_series(lookup_df, "left")
    lookup_keys = same_names(*place_keys)
    hot_places = F.broadcast(place_stats.filter("is_busy").select(*place_keys))
    # Add a null-date row per hot place so the inner join keeps places missing from the table.
    hot_lookup = _join(
        lookup_df, hot_places, lookup_keys, True, "left_semi"
    ).unionByName(hot_places, allowMissingColumns=True)
    cold_lookup = _join(lookup_df, hot_places, lookup_keys, True, "left_anti")
    cold_key_counts = place_stats.filter("NOT is_busy").select(
        *place_keys, "line_count"
    )
    cold_df = _join(df, hot_places, place_keys, True, "left_anti")
    cold_df = lookup(
        cold_df, cold_lookup, on, skew=SkewSpec(skew.row_id, cold_key_counts)
    )
    return join_packed_series(hot_lookup, "inner").unionByName(cold_df)


def fits_memory(lookup_df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Check whether a materialized, string-keyed table fits the broadcast memory budget.

    Assumes a few numeric values per key. Strings and coordinates compress poorly, so the usual
    on-disk size check overestimates the memory they need.
    """
    limit = broadcast_bytes(lookup_df.sparkSession) * _MEMORY_PER_STORED_BYTE
    if estimate_size_bytes(lookup_df) > limit:
        return False
    # A broadcast stores each key twice: as the hash key and inside the row.
    memory_bytes = F.sum(
        2 * F.octet_length(F.concat_ws("", *key_cols)) + _MEMORY_PER_ENTRY
    )
    return (lookup_df.agg(memory_bytes).first()[0] or 0) <= limit


@cache
def same_names(*names: str) -> JoinKeys:
    """Build the `on` mapping for join keys that have the same names on both sides."""
    return {name: F.col(name) for name in names}


def anti_join(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`, which may be much larger.

    `df` must be materialized and keys must be unique. An anti-join can only broadcast its right
    side, so `existing_df` is first filtered to the keys in `df`. This lets Spark broadcast the
    small side twice instead of shuffling the large one. If `df` is large, the matched keys are
    materialized first, as Spark would otherwise shuffle `df` before seeing how few there are.
    """
    matched_keys = existing_df.select(*key_cols).join(df, list(key_cols), "left_semi")
    if not fits_broadcast(df):
        matched_keys = _with_join_hint(materialize(matched_keys, "known-keys"))
    return df.join(matched_keys, list(key_cols), "left_anti").selectExpr(*df.columns)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) by a null-safe join to the materialized `keys_df`."""
    on = same_names(*keys_df.columns)
    keys_df = _with_join_hint(keys_df)
    return _join(df, keys_df, on, True, "left_semi"), _join(
        df, keys_df, on, True, "left_anti"
    )


def outer_join(
    store: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on unique keys, avoiding a shuffle of `store` when `changes` is small.

    Spark's built-in full outer join cannot broadcast either side.
    """
    changes = materialize(changes, "changes")
    joined_df = lookup(store, changes, same_names(*key_cols))
    return joined_df.unionByName(
        anti_join(changes, store, key_cols), allowMissingColumns=True
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: JoinKeys,
    null_is_key: bool,
    how: str = "left",
) -> DataFrame:
    aliases = {name: f"_key_{name}" for name in on}
    conditions = [
        (
            expr.eqNullSafe(F.col(aliases[name]))
            if null_is_key
            else expr == F.col(aliases[name])
        )
        for name, expr in on.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _with_join_hint(df: DataFrame) -> DataFrame:
    return df.hint(_choose_join_strategy(df))


def _choose_join_strategy(df: DataFrame) -> str:
    """Choose a hash join to avoid a sort if `df` or each partition is small, else sort-merge."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    limit = broadcast_bytes(spark)
    if size_bytes <= limit:
        return "broadcast"
    return (
        "shuffle_hash"
        if size_bytes // shuffle_partitions(spark) <= limit // 2
        else "merge"
    )


def _count_rows_if_large(key_counts: DataFrame, known_count: int | None) -> int | None:
    """Return the row count, or None if it is low enough to broadcast all matching entries."""
    count = known_count or key_counts.agg(F.sum("line_count")).first()[0] or 0
    return (
        count
        if count * _TYPICAL_ENTRY_BYTES > broadcast_bytes(key_counts.sparkSession)
        else None
    )


def _pack_into_arrays(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, with an index-aligned `_all_<name>` array for each column."""
    entries = F.collect_list(F.struct(*columns)).alias("_entries")
    arrays = (F.col("_entries")[name].alias(f"_all_{name}") for name in columns)
    packed_df = df.repartition(*key_cols).groupBy(*key_cols).agg(entries)
    return materialize(packed_df.select(*key_cols, *arrays), "series")


def _compute_place_load(
    lookup_df: DataFrame, key_counts: DataFrame, memory_per_entry: int, limit: int
) -> DataFrame | None:
    """Return row counts and series sizes per place, or None if all series fit in `limit` bytes.

    `is_busy` flags the places to broadcast, chosen greedily by input rows per byte up to `limit`.
    """
    key_cols = key_counts.drop("line_count").columns
    # An approximate count avoids shuffling by place and suffices when the series fit comfortably.
    entry_count, series_count = lookup_df.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*key_cols))
    ).first()
    if (
        entry_count * memory_per_entry
        + series_count * _ESTIMATE_MARGIN * _MEMORY_PER_SERIES
        <= limit
    ):
        return None
    sizes_df = lookup_df.groupBy(*key_cols).agg(
        (F.count("*") * memory_per_entry).alias("size")
    )
    memory_bytes = F.sum(F.col("size") + _MEMORY_PER_SERIES)
    sizes_df, metrics = materialize_with_metrics(
        sizes_df, "series-sizes", memory=memory_bytes
    )
    if (metrics["memory"] or 0) <= limit:
        return None
    place_stats = sizes_df.unionByName(key_counts, allowMissingColumns=True).fillna(
        0, ["size", "line_count"]
    )
    priority = F.floor(
        8 * F.log2(F.sum("line_count") / (F.sum("size") + _MEMORY_PER_SERIES))
    )
    totals = (F.sum(name).alias(name) for name in ("size", "line_count"))
    place_stats = place_stats.groupBy(*key_cols).agg(*totals, priority.alias("worth"))
    place_stats = materialize(place_stats.dropna(subset="worth"), "place-worths")
    selected_tiers = []
    for tier, size_bytes in sorted(
        place_stats.groupBy("worth").agg(memory_bytes).collect(), reverse=True
    ):
        if size_bytes <= limit:
            selected_tiers.append(tier)
            limit -= size_bytes
    return place_stats.withColumn("is_busy", F.col("worth").isin(selected_tiers))


def _find_hot_keys(key_counts: DataFrame, row_count: int) -> DataFrame:
    """Return the keys too large for one salt bucket, with their bucket count in `_pieces`.

    With a target of n buckets overall, each hot key holds more than 1/n of all rows, so there are
    fewer than n hot keys regardless of input size.
    """
    bucket_size = row_count / (
        shuffle_partitions(key_counts.sparkSession) * PIECES_PER_PARTITION
    )
    num_buckets = F.ceil(F.sum("line_count") / bucket_size).alias("_pieces")
    buckets_per_key = key_counts.groupBy(*key_counts.drop("line_count").columns).agg(
        num_buckets
    )
    return F.broadcast(materialize(buckets_per_key.filter("_pieces > 1"), "hot-keys"))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    null_is_key: bool,
    row_id: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Left join with hot keys salted, replicating their lookup rows to every salt bucket."""
    key_cols = hot_keys.drop("_pieces").columns
    num_buckets = F.coalesce("_pieces", F.lit(1))
    salted_df = _join(
        df, hot_keys, {name: on[name] for name in key_cols}, null_is_key=True
    )
    salted_df = salted_df.withColumn(
        "_piece", F.pmod(F.xxhash64(row_id), num_buckets)
    ).drop("_pieces")
    replicated_df = _join(lookup_df, hot_keys, same_names(*key_cols), null_is_key=True)
    replicated_df = replicated_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    replicated_df = replicated_df.drop("_pieces").hint(_choose_join_strategy(lookup_df))
    return _join(
        salted_df, replicated_df, {**on, **same_names("_piece")}, null_is_key
    ).drop("_piece")
