"""Range-partition the ordered rows of hot keys into consecutive slices of roughly equal size.

Split points are positions in the sort order rather than time boundaries, so even a burst within one second
can be split. They are chosen from a fixed-size sample, and every row is then assigned a slice number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    pmod,
    rand,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

SLICE_COL = "_slice"
IS_SPLIT_COL = "_is_cut"

# Caps the sample size and therefore the number of split points, which are collected and broadcast.
MAX_SHARES = 16384

_SAMPLES_PER_SHARE = 32


@dataclass(frozen=True)
class SlicedRows:
    """Rows with ``SLICE_COL`` (ascending within each key) and ``IS_SPLIT_COL`` (whether the key has several slices).

    ``has_flood`` is true if a group of rows with identical key and order values is too large for one slice.
    """

    rows: DataFrame
    has_flood: bool


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    shares: int,
    min_rows: int,
    slices_per_share: int = 1,
    repeatable: bool = False,
) -> SlicedRows | None:
    """Split keys larger than one share into slices, or return None if there are no such keys.

    A share is roughly ``1 / shares`` of all rows, and at least ``min_rows``. If ``repeatable`` is set, sampling
    is hash-based: the split points are independent of the physical layout, but duplicate rows go undetected.

    Triggers a Spark job that scans the key and order columns.
    """
    per_share = min(_SAMPLES_PER_SHARE, min_rows)
    sample_hash = xxhash64(*keys, *order_cols) if repeatable else xxhash64(rand(seed=0))
    row_struct = struct(
        _key_hash(keys, order_cols).alias("_key_hash"),
        struct(*order_cols).alias("position"),
    )
    sample_df = _sample_rows(
        df,
        row_struct,
        sample_hash,
        size=per_share * min(shares, MAX_SHARES),
        one_in=min_rows // per_share,
    )
    split_points = _choose_split_points(
        sample_df, per_share, per_slice=max(per_share // slices_per_share, 1)
    ).toArrow()
    if not split_points.num_rows:
        return None

    split_points_df = broadcast(df.sparkSession.createDataFrame(split_points))
    df = df.withColumn("_key_hash", _key_hash(keys, order_cols)).join(
        split_points_df, "_key_hash", "left"
    )
    df = df.withColumns(
        {
            SLICE_COL: lit(0),
            IS_SPLIT_COL: isnotnull("_cuts"),
            "_position": struct(*order_cols),
        }
    )
    # Binary search over the key's split points, unrolled so that it stays in generated code.
    for power in reversed(range(max(map(len, split_points["_cuts"])).bit_length())):
        step = 2**power
        df = df.withColumn(
            SLICE_COL,
            expr(
                f"{SLICE_COL} + if(get(_cuts, {SLICE_COL} + {step - 1}) <= _position, {step}, 0)"
            ),
        )
    return SlicedRows(
        df.drop(*split_points.column_names, "_position"),
        has_flood=any(split_points["_has_flood"].to_pylist()),
    )


def _key_hash(keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    # Without keys, all rows get the same hash. Avoid a literal, which Spark cannot use as a join key.
    return xxhash64(*keys) if keys else xxhash64(order_cols[0]).bitwiseAND(0)


def _sample_rows(
    df: DataFrame, row_struct: Column, sample_hash: Column, size: int, one_in: int
) -> DataFrame:
    """Uniformly sample at most ``size`` structs. Keeping the minimum hash per bucket avoids counting rows first."""
    return (
        df.withColumn("_ticket", shiftrightunsigned(sample_hash, 1))
        .where(col("_ticket") <= (2**63 - 1) // one_in)
        .groupBy(pmod("_ticket", lit(size)))
        .agg(min_by(row_struct, "_ticket").alias("row"))
        .select("row.*")
    )


def _choose_split_points(
    sample_df: DataFrame, per_share: int, per_slice: int
) -> DataFrame:
    """Return ascending split points for each key with more than ``per_share`` sampled rows."""
    sample_index = (
        row_number().over(Window.partitionBy("_key_hash").orderBy("position")) - 1
    )
    split_points = sort_array(collect_list(when(col("slice") > 0, col("start"))))
    return (
        sample_df.withColumn("slice", floor(sample_index / per_slice))
        .groupBy("_key_hash", "slice")
        .agg(F.min("position").alias("start"), count("*").alias("drawn"))
        .groupBy("_key_hash")
        .agg(split_points.alias("_cuts"), F.sum("drawn").alias("drawn"))
        .where(col("drawn") > per_share)
        .select(
            "_key_hash",
            "_cuts",
            (array_distinct("_cuts") != col("_cuts")).alias("_has_flood"),
        )
    )
