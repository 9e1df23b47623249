"""A count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast would be saturated by a large corpus, so this one is sharded by hash.
Documents are partitioned into blocks. Each block sends every shard a sparse partial sketch, using six bytes
per distinct key regardless of its frequency. Each shard merges its sketches and returns to each block the
keys that may occur more than once. The full sketch is never materialized on one machine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tidewatch.llm.arrays import (
    bounds_from_lengths,
    mix64,
    pack_binary,
    lookup_indices,
    unpack_binary,
)
from tidewatch.llm.tables import select_id_and_text, stage
from tidewatch.session import task_count

# The shuffle has one row per (block, shard) pair, so use larger blocks for very large corpora if task memory allows.
BLOCK_BYTES = "spark.tidewatch.textBlockBytes"

_BLOCKS_PER_SHARD = 2
_BUCKETS_PER_TASK = 16
_MAX_COPIES_PER_BATCH = 10_000
_DEPTH = 3
_COUNTERS_PER_KEY = 4
_SKETCH_SCHEMA = "shard int, block int, addresses binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint16).max

BlockProcessor = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Sharding:
    """Partitions 64-bit keys across shards. Within a shard, a key is identified by a 32-bit address."""

    shards: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)).astype(np.int64) % self.shards

    def sketch(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Build a block's partial sketch, with one row per shard that its keys map to."""
        slots, counts = np.unique(self._slots(keys), return_counts=True)
        shards, sizes = np.unique(slots >> 32, return_counts=True)
        return pa.table(
            {
                "shard": shards.astype(np.int32),
                "block": np.full(len(shards), block_id, np.int32),
                "addresses": pack_binary(
                    slots.astype(np.uint32), bounds_from_lengths(sizes)
                ),
                "counts": pack_binary(
                    np.minimum(counts, _MAX_COUNT).astype(np.uint16),
                    bounds_from_lengths(sizes),
                ),
            }
        )

    def estimates(self, keys: np.ndarray, block_counts: pa.Table) -> np.ndarray:
        """Estimate the corpus frequency of a block's keys. Counts are never underestimated, but saturate at 65535."""
        addresses, bounds = unpack_binary(block_counts["addresses"], np.uint32)
        repeated_slots = (
            np.repeat(
                block_counts["shard"].to_numpy().astype(np.int64), np.diff(bounds)
            )
            << 32
            | addresses
        )
        counts = np.append(
            unpack_binary(block_counts["counts"], np.uint16)[0], np.uint16(1)
        )
        return counts[lookup_indices(self._slots(keys), repeated_slots)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return self.shard_of(keys) << 32 | keys.astype(np.uint32)


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks of a few megabytes. All passes in a query reuse one shuffle of the texts."""

    rows: DataFrame
    sharding: Sharding
    has_flood: bool

    @classmethod
    def of(cls, documents: DataFrame) -> DocumentBlocks:
        """Hash-partition by both id and text, so neither duplicate texts nor duplicate ids cause skew.

        Identical rows always hash to the same block, so if skew is detected they are first deduplicated and counted.
        """
        texts = select_id_and_text(documents)
        num_tasks = task_count(documents.sparkSession)
        row_hash = xxhash64("doc_id", "text")
        row_bytes = coalesce(octet_length("text"), lit(0)) + 32
        buckets = texts.groupBy(pmod(row_hash, lit(_BUCKETS_PER_TASK * num_tasks))).agg(
            F.sum(row_bytes).alias("size")
        )
        total_bytes, max_bucket_bytes = (
            value or 0 for value in buckets.agg(F.sum("size"), F.max("size")).first()
        )

        block_bytes = int(documents.sparkSession.conf.get(BLOCK_BYTES, str(4 << 20)))
        is_skewed = (
            max_bucket_bytes
            > 2 * total_bytes / (_BUCKETS_PER_TASK * num_tasks) + block_bytes
        )
        if is_skewed:
            df = stage(
                texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies")),
                "distinct-rows",
            )
        else:
            df = texts.withColumn("copies", lit(1).cast("long"))
        num_blocks = total_bytes // block_bytes
        block_id = pmod(row_hash, lit(max(num_tasks, num_blocks))).cast("int")
        return cls(
            df.withColumn("block", block_id),
            Sharding(max(num_tasks, num_blocks // _BLOCKS_PER_SHARD)),
            is_skewed,
        )

    def count(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Sketch the keys of every block and return the merged counts used by :meth:`Sharding.estimates`."""
        sharding = self.sharding

        def build_sketch(block: pa.Table) -> pa.Table:
            return sharding.sketch(block["block"][0].as_py(), extract_keys(block))

        return (
            self.rows.groupBy("block")
            .applyInArrow(build_sketch, _SKETCH_SCHEMA)
            .groupBy("shard")
            .applyInArrow(_merge, _SKETCH_SCHEMA)
        )

    def revisit(
        self, lookup_df: DataFrame, process_block: BlockProcessor, schema: str
    ) -> DataFrame:
        """Cogroup with ``lookup_df`` by block and apply ``process_block``, with documents in deterministic order."""

        def process_sorted(block: pa.Table, block_lookup: pa.Table) -> pa.Table:
            return process_block(
                block.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
                block_lookup,
            )

        return (
            self.rows.groupBy("block")
            .cogroup(lookup_df.groupBy("block"))
            .applyInArrow(process_sorted, schema)
        )

    def describe(
        self, lookup_df: DataFrame, process_block: BlockProcessor, schema: str
    ) -> DataFrame:
        """Like :meth:`revisit`, but restores duplicate rows. ``process_block`` must return one row per document."""

        def process_with_copies(block: pa.Table, block_lookup: pa.Table) -> pa.Table:
            return process_block(block, block_lookup).append_column(
                "copies", block["copies"]
            )

        df = self.revisit(lookup_df, process_with_copies, f"{schema}, copies long")
        copies = col("copies")
        if self.has_flood:
            batches = df.withColumn(
                "_first", explode(sequence(lit(1), copies, lit(_MAX_COPIES_PER_BATCH)))
            )
            copy_indices = sequence(
                "_first", least(col("_first") + _MAX_COPIES_PER_BATCH - 1, copies)
            )
            df = batches.repartition(task_count(df.sparkSession)).withColumn(
                "_first", explode(copy_indices)
            )
        return df.drop("copies", "_first")


def _merge(sketches: pa.Table) -> pa.Table:
    """Merge a shard's partial sketches, keeping each block's addresses whose count-min estimate exceeds 1."""
    addresses, bounds = unpack_binary(sketches["addresses"], np.uint32)
    counts = unpack_binary(sketches["counts"], np.uint16)[0]
    estimates = np.full(len(addresses), _MAX_COUNT, np.uint16)
    hashes = addresses.astype(np.uint64)
    for _ in range(_DEPTH):
        hashes = mix64(hashes)
        counter_indices = (hashes % np.uint64(_COUNTERS_PER_KEY * len(addresses))).view(
            np.int64
        )
        estimates = np.minimum(
            estimates, np.bincount(counter_indices, counts)[counter_indices]
        ).astype(np.uint16)
    repeated = np.flatnonzero(estimates > 1)
    repeated_bounds = np.searchsorted(repeated, bounds)
    columns = [
        pack_binary(addresses[repeated], repeated_bounds),
        pack_binary(estimates[repeated], repeated_bounds),
    ]
    return pa.table(
        [sketches["shard"], sketches["block"], *columns], names=sketches.column_names
    )
