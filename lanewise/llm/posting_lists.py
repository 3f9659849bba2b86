"""Posting lists for similarity joins that need a few matches per member rather than all pairs.

Spark co-locates the postings of each key. A task then probes each posting against its list until
it has found a given number of candidates. The join repeats this with a higher limit for members
that are still unresolved, so no match is lost, and a group of n near-duplicates costs about n
pairs instead of n squared.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.layout import store
from lanewise.llm.ragged import (
    parent_indices,
    iter_weighted_slices,
    concat_ranges,
    run_start_mask,
)
from lanewise.operators.joins import PIECES_PER_PARTITION
from lanewise.session import shuffle_partitions

_PRECEDING_KEYS = 4
_SAMPLED_ONE_IN = 16
_SMALLEST_PIECE = 256
_POSTINGS_PER_PARTITION = 2_000_000
_POSTINGS_AT_ONCE = 30_000
_PAIRS_AT_ONCE = 1 << 16


def build_postings(members: DataFrame, with_preceding: bool = False) -> DataFrame:
    """Explode each member's `prefix` into one row per `position` and `key`.

    Near-duplicates share most of their lists. `with_preceding` adds the keys just before this one,
    so a pair that shares an earlier list can be skipped and is emitted roughly once overall.
    """
    postings = members.select("*", F.posexplode("prefix").alias("position", "key"))
    if with_preceding:
        keys = (
            F.get("prefix", F.col("position") - lag)
            for lag in range(1, _PRECEDING_KEYS + 1)
        )
        postings = postings.withColumn("preceding", F.array(*keys))
    return postings.drop("prefix")


class PostingLists:
    """Postings grouped by integer `key`, with long lists salted into buckets to limit skew.

    A bucket (`piece`) is a fraction of a partition. The number of lists longer than that is thus
    bounded by a small multiple of the partition count, and only their keys are broadcast. List
    lengths are estimated from a sample of the members, which affects partitioning but not results.
    """

    def __init__(self, postings: DataFrame, id_columns: Sequence[str]):
        sample = postings.filter(F.pmod(F.xxhash64(*id_columns), _SAMPLED_ONE_IN) == 0)
        estimated_rows = sample.count() * _SAMPLED_ONE_IN
        min_partitions = math.ceil(estimated_rows / _POSTINGS_PER_PARTITION)
        self._partitions = max(
            shuffle_partitions(postings.sparkSession), min_partitions
        )
        bucket_size = max(
            _SMALLEST_PIECE, estimated_rows / self._partitions / PIECES_PER_PARTITION
        )
        num_buckets = F.ceil(F.count("*") * _SAMPLED_ONE_IN / bucket_size).alias(
            "pieces"
        )
        long_lists = (
            sample.groupBy("key").agg(num_buckets).filter("pieces > 1").toArrow()
        )

        self.any_cut = len(long_lists) > 0
        self._long_lists = F.broadcast(
            postings.sparkSession.createDataFrame(long_lists)
        )
        salt = F.pmod(F.xxhash64("key", *id_columns), F.col("pieces"))
        self._postings = self._with_pieces(postings).withColumn("piece", salt)

    def in_cut_lists(self) -> DataFrame:
        """Return the postings of salted lists, which `within_pieces` only partially compares."""
        return self._postings.filter("pieces > 1")

    def within_pieces(self) -> DataFrame:
        """Partition for `rebatch_by_posting_list` so each posting probes only its own bucket."""
        return self._together(self._postings)

    def visited_by(self, probes: DataFrame) -> DataFrame:
        """Partition for `rebatch_by_posting_list`, replicating probes to all their list's buckets."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        probe_side = self._with_pieces(probes).withColumn("piece", all_salts)
        build_side = self._postings.withColumn("visiting", F.lit(False))
        return self._together(
            build_side.unionByName(probe_side.withColumn("visiting", F.lit(True)))
        )

    def _with_pieces(self, postings: DataFrame) -> DataFrame:
        return postings.join(self._long_lists, "key", "left").fillna({"pieces": 1})

    def _together(self, postings: DataFrame) -> DataFrame:
        salted_key = F.col("key").cast("long").bitwiseXOR(F.shiftleft("piece", 32))
        salted = postings.withColumn("list", salted_key).drop("key", "piece", "pieces")
        return salted.repartition(self._partitions, "list").sortWithinPartitions("list")


def limit_pairs_per_member(pairs: DataFrame, limit: int) -> DataFrame:
    """Materialize the first `limit` distinct `earlier` candidates of each `later` member.

    `may_have_more` is set on the last pair of a member that reaches the limit. A member below the
    limit has exhausted all the postings available to it.
    """
    row_number = F.row_number().over(Window.partitionBy("later").orderBy("earlier"))
    ranked = pairs.repartition("later").distinct().withColumn("place", row_number)
    at_limit = (F.col("place") == limit).alias("may_have_more")
    return store(
        ranked.filter(F.col("place") <= limit).select("later", "earlier", at_limit),
        "pairs",
    )


def rebatch_by_posting_list(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's postings so that no `list` is split across batches."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        list_ids = batch["list"].to_numpy()
        last_start = int(np.searchsorted(list_ids, list_ids[-1]))
        if last_start and num_rows + last_start >= _POSTINGS_AT_ONCE:
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer = []
            num_rows = 0
            batch = batch[last_start:]
        buffer.append(batch)
        num_rows += len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


class SortedPostingLists:
    """A `rebatch_by_posting_list` batch with each list sorted by a 32-bit rank for binary search.

    `seekers` holds the probe row indices: the `visiting` rows if that column exists, else all rows.
    """

    def __init__(self, batch: pa.RecordBatch, ranks: np.ndarray):
        has_probe_flag = "visiting" in batch.schema.names
        is_probe = (
            batch["visiting"].to_numpy(zero_copy_only=False) if has_probe_flag else 0
        )
        sort_keys = (
            2 * np.cumsum(run_start_mask(batch["list"].to_numpy())) + is_probe << 32
        ) + ranks
        order = np.argsort(sort_keys)
        self.rows = batch.take(order)
        self._places = sort_keys[order]
        self.ranks = ranks[order]
        self.seekers = (
            np.flatnonzero(is_probe[order]) if has_probe_flag else np.arange(len(order))
        )
        self._preceding = self._present = None
        if "preceding" in batch.schema.names:
            keys = self.rows["preceding"].flatten()
            self._preceding = keys.fill_null(0).to_numpy().reshape(len(order), -1)
            self._present = (
                keys.is_valid().to_numpy(zero_copy_only=False).reshape(len(order), -1)
            )

    def pairs(
        self,
        min_rank: np.ndarray | int,
        max_rank: np.ndarray,
        filter_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
        limit: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of each probe and its first `limit` candidates in the rank range.

        `filter_pairs` takes pairs of row indices and returns the positions of the pairs that pass,
        in ascending order.
        """
        probes, list_base = self.seekers, self._places[self.seekers] >> 33 << 33
        starts = np.searchsorted(self._places, list_base + min_rank)
        ends = np.searchsorted(self._places, list_base + max_rank, "right")
        remaining, scan_size = np.full(len(probes), limit), 16
        while (active := (starts < ends) & (remaining > 0)).any():
            probes, starts, ends, remaining = (
                arr[active] for arr in (probes, starts, ends, remaining)
            )
            lengths = np.minimum(ends - starts, scan_size)
            for chunk in iter_weighted_slices(lengths, _PAIRS_AT_ONCE):
                probe_idx = parent_indices(lengths[chunk]) + chunk.start
                candidates = concat_ranges(starts[chunk], lengths[chunk])
                hits = filter_pairs(probes[probe_idx], candidates)
                if self._preceding is not None:
                    hits = hits[
                        ~self._have_met(probes[probe_idx[hits]], candidates[hits])
                    ]
                hit_ordinals = np.arange(len(hits)) - np.searchsorted(
                    probe_idx[hits], probe_idx[hits]
                )
                if len(selected := hits[hit_ordinals < remaining[probe_idx[hits]]]):
                    np.subtract.at(remaining, probe_idx[selected], 1)
                    yield probes[probe_idx[selected]], candidates[selected]
            starts, scan_size = starts + lengths, min(4 * scan_size, _PAIRS_AT_ONCE)

    def _have_met(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        equal = self._preceding[left, :, None] == self._preceding[right, None, :]
        return (
            equal & self._present[left, :, None] & self._present[right, None, :]
        ).any((1, 2))
