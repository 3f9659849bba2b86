"""Incrementally update the enriched table as loads of order lines arrive."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise import rules, schemas
from lanewise.operators.destinations import (
    COORDINATES,
    DESTINATION_KEY,
    FINAL_COORD_SOURCES,
    count_destinations,
    resolve_destinations,
)
from lanewise.operators.enrichment import (
    Enrichment,
    latitude_median,
    build_training_table,
)
from lanewise.operators.joins import SkewSpec, lookup, same_names, anti_join
from lanewise.operators.medians import (
    Medians,
    count_values,
    count_missing_per_row,
    medians_from_counts,
    medians_table,
)
from lanewise.session import run_concurrently
from lanewise.sources import files
from lanewise.sources.scratch import materialize, scratch_scope
from lanewise.sources.tables import Tables
from lanewise.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_STORED_LINES_SCHEMA = StructType(
    [f for f in schemas.ORDER_LINES if f.name not in ("order_id", "remark")]
)
_KEY = ("line_id",)


class IncrementalEnrichment:
    """Maintain `enriched` so that after each load it matches a full recompute over all lines.

    The destination table and the value counts used for medians are persisted and updated
    incrementally. Existing lines are reprocessed only if their destination coordinates changed or
    a median used to impute one of their values changed. Lookup tables must not change between loads.

    Every write is tagged with the load name and the enriched table is written last, so each load
    is atomic for readers and an interrupted load can be resumed.
    """

    def __init__(self, tables: Tables, folder: str, year: int = rules.HISTORY_YEAR):
        def open_table(name: str, **options) -> VersionedTable:
            return VersionedTable(tables.spark, files.join(folder, name), **options)

        self.tables, self.year = tables, year
        self.enriched = open_table(
            "enriched", schema=schemas.ENRICHED_LINES, key=_KEY, keeps="all"
        )
        self._lines = open_table(
            "order_lines", schema=_STORED_LINES_SCHEMA, keeps="all"
        )
        self._destinations = open_table("destinations")
        self._value_counts = open_table("value_counts")
        self._medians = open_table("medians")

    def finished_loads(self) -> list[str]:
        return self.enriched.tags()

    def apply(self, loads: Mapping[str, DataFrame]) -> DataFrame:
        """Process any unfinished loads, identified by name, and return the enriched table."""
        finished = self.finished_loads()
        interrupted = [
            load_name for load_name in self._lines.tags() if load_name not in finished
        ]
        for load_name in dict.fromkeys([*interrupted, *loads]):
            if load_name in finished:
                logger.info("Load %s is already in", load_name)
                continue
            with scratch_scope(self.tables.spark):
                if load_name not in interrupted:
                    self._receive(load_name, loads[load_name])
                self._enrich(load_name)
            logger.info("Load %s is done", load_name)
        return self.enriched.read()

    def _receive(self, load_name: str, lines: DataFrame) -> None:
        """Append the load's lines, deduplicated against earlier loads."""
        if self._lines.exists():
            lines = anti_join(lines, self._lines.read(), _KEY)
        self._lines.append(lines.selectExpr(*_STORED_LINES_SCHEMA.names), load_name)

    def _enrich(self, load_name: str) -> None:
        spark = self.tables.spark
        prev_load = next(reversed(self.finished_loads()), None)
        lines = self._lines.written_as(load_name)
        destinations, medians = run_concurrently(
            spark,
            [
                partial(self._add_destinations, lines, load_name, prev_load),
                partial(self._add_values, lines, load_name, prev_load),
            ],
        )
        medians |= latitude_median(destinations)
        self._medians.replace(
            medians_table(spark, schemas.IMPUTED_FEATURES, medians), load_name
        )
        if prev_load:
            lines = lines.unionByName(
                self._outdated_lines(prev_load, destinations, medians)
            )
        batch_tables = self.tables.replace(order_lines=lines)
        labelled = Enrichment(
            batch_tables, self.year, destinations=destinations
        ).labelled
        self.enriched.upsert(build_training_table(labelled, medians), load_name)

    def _add_destinations(
        self, lines: DataFrame, load_name: str, prev_load: str | None
    ) -> DataFrame:
        """Merge the load into the destination table and return the cumulative destinations."""
        prev_destinations = (
            self._destinations.read(as_of=prev_load) if prev_load else None
        )
        destinations = resolve_destinations(
            count_destinations(lines, prev_destinations), self.tables
        )
        self._destinations.replace(destinations, load_name)
        return destinations

    def _add_values(
        self, lines: DataFrame, load_name: str, prev_load: str | None
    ) -> dict[str, float]:
        """Merge the load into the value counts and return the medians across all loads."""
        counts = count_values(lines, schemas.RAW_NUMERIC_FEATURES)
        if prev_load:
            combined = counts.unionByName(self._value_counts.read(as_of=prev_load))
            counts = combined.groupBy("feature", "value").agg(
                F.sum("line_count").alias("line_count")
            )
        self._value_counts.replace(counts, load_name)
        return medians_from_counts(self._value_counts.read(as_of=load_name))

    def _outdated_lines(
        self, prev_load: str, destinations: DataFrame, medians: Medians
    ) -> DataFrame:
        """Return previously loaded lines whose enriched rows are stale."""
        old_medians = self._medians.read(as_of=prev_load).collect()
        changed_features = [
            name for name, median in old_medians if median != medians.get(name)
        ]
        join_keys = same_names(*DESTINATION_KEY)

        is_provisional = ~F.col("coord_source").isin(*FINAL_COORD_SOURCES)
        old_coords = self._destinations.read(as_of=prev_load).filter(is_provisional)
        old_coords = old_coords.select(
            *DESTINATION_KEY, F.struct(*COORDINATES).alias("_old")
        )
        is_outdated = ~F.col("_old").eqNullSafe(F.struct(*COORDINATES))
        if "dest_lat_abs" in changed_features:
            is_outdated |= F.col("dest_lat").isNull()
        joined = lookup(
            destinations.filter(is_provisional), old_coords, join_keys, null_is_key=True
        )
        changed = joined.filter(F.col("_old").isNotNull() & is_outdated)
        changed = materialize(
            changed.select(*DESTINATION_KEY, F.lit(True).alias("_moved")), "moved"
        )

        flagged_lines = lookup(
            self._lines.read(as_of=prev_load),
            changed,
            {**join_keys, "written_country": F.col("country")},
            null_is_key=True,
            skew=SkewSpec(
                "line_id", destinations.select(*DESTINATION_KEY, "line_count")
            ),
        )
        needs_reimputation = (
            count_missing_per_row(
                [
                    name
                    for name in changed_features
                    if name in schemas.RAW_NUMERIC_FEATURES
                ]
            )
            > 0
        )
        return flagged_lines.filter(F.col("_moved") | needs_reimputation).drop("_moved")
