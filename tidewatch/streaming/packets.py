"""Serialize rows into packets (compressed Arrow tables of thousands of rows) for Spark's state store.

State store overhead depends far more on the number of entries looked up, logged and evicted than on their size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFER_BYTES = 8 * 2**20


def to_nullable_schema(df: DataFrame) -> StructType:
    """Return the schema with every column nullable and its metadata, including any watermark, removed."""
    return StructType([StructField(field.name, field.dataType) for field in df.schema])


def pack_events(
    events: DataFrame,
    columns: list[Column | str],
    group_key: Column,
    build_payload: Callable[[pa.Table], tuple[pa.Table, np.ndarray]],
) -> DataFrame:
    """Pack ``columns`` of a watermarked stream, a few megabytes at a time, into one ``packet`` per ``group_key``.

    ``build_payload`` maps a packet's rows to its payload and its event times, in ascending epoch milliseconds.
    One row is emitted per ``time``, and only the last one contains the packet. Spark drops and counts late rows as
    usual, so a stateful operator can tell from the remaining rows which part of a packet is on time.
    ``number`` uniquely identifies a packet within a task.
    """
    schema = to_arrow_schema(to_nullable_schema(events.select(columns)))

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packet_count = 0
        for table in _buffer_batches(batches):
            order = np.argsort(table["_group"].to_numpy(), kind="stable")
            groups, starts, sizes = np.unique(
                table["_group"].to_numpy()[order], return_index=True, return_counts=True
            )
            table = table.drop_columns("_group").cast(schema).take(order)
            payloads, times = zip(
                *(
                    build_payload(table.slice(start, size))
                    for start, size in zip(starts, sizes)
                )
            )
            counts = [len(group_times) for group_times in times]
            group_idx = np.repeat(np.arange(len(groups)), counts)
            packets = np.full(len(group_idx), None)
            for end, payload in zip(np.cumsum(counts), payloads):
                packets[end - 1] = to_bytes(payload)
            yield pa.record_batch(
                {
                    "group": groups[group_idx],
                    "number": packet_count + group_idx,
                    "time": np.concatenate(times),
                    "packet": packets,
                }
            )
            packet_count += len(groups)

    return (
        events.select(*columns, group_key.alias("_group"))
        .mapInArrow(
            pack_batches, "group bigint, number bigint, time bigint, packet binary"
        )
        .select(
            "*",
            timestamp_millis("time").alias("ts", metadata=events.schema["ts"].metadata),
        )
    )


def unpack(packets_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the ``packet`` column into rows."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet in batch["packet"]:
                yield from from_bytes(packet.as_py()).to_batches()

    return packets_df.select("packet").mapInArrow(unpack_batches, schema)


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_bytes(packet: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        packet, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
