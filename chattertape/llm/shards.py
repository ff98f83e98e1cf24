"""Shuffle large numbers of small integer records, packed into one compressed row per shard.

A *table* here is a columnar array of shape ``(columns, records)``. One Spark row per corpus token
would take many times the space of the text; packed records take about the same space as the text.

Packing is only efficient when the fan-out is low. With more shards than the fan-out limit, records
are routed through several shuffles, or *hops*, each of which resolves one digit of the shard id.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chattertape.llm.arrays import run_starts

PACKED_SCHEMA = "shard long, records binary"

# Maximum splits of a table per hop; beyond this, an extra shuffle is cheaper than tiny rows.
FAN_OUT = 1 << 12

RECORDS_PER_BATCH = 1 << 19

_HEADER_BYTES = 8

Batches = Iterable[pa.RecordBatch]

# Pairs of (destination shard id per record, table).
RoutedRecords = Iterator[tuple[np.ndarray, np.ndarray]]


def pack(table: np.ndarray) -> bytes:
    """Byte-shuffle and compress a table, so that small integers take little space."""
    value_bytes = np.ascontiguousarray(table).view(np.uint8).reshape(*table.shape, 8)
    planes = np.empty((len(table), 8, table.shape[1]), np.uint8)
    for byte_idx in range(8):
        planes[:, byte_idx] = value_bytes[:, :, byte_idx]
    header = np.array(table.shape, np.uint32).tobytes()
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    num_columns, num_records = np.frombuffer(packed, np.uint32, 2).tolist()
    planes = pa.decompress(
        packed[_HEADER_BYTES:], num_columns * num_records * 8, "zstd"
    )
    planes = np.frombuffer(planes, np.uint8).reshape(num_columns, 8, num_records)
    table = np.empty((num_columns, num_records, 8), np.uint8)
    for byte_idx in range(8):
        table[:, :, byte_idx] = planes[:, byte_idx]
    return table.view(np.uint64)[:, :, 0]


def pack_by_shard(shard_ids: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per distinct shard in ``shard_ids``, preserving record order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = run_starts(shard_ids[order])
    parts = np.split(table.take(order, axis=1), starts, axis=1)[1:]
    packed = pa.array([pack(part) for part in parts], pa.binary())
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int64), "records": packed}
    )


def repartition_by_shard(packed: DataFrame, *order_cols: str) -> DataFrame:
    """Repartition by shard, then sort each partition by shard and ``order_cols``."""
    return packed.repartition("shard").sortWithinPartitions("shard", *order_cols)


def read_shards(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard id in a task's input with its tables, which are unpacked lazily."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["records"].to_pylist())
    )
    for shard_id, shard_rows in groupby(rows, itemgetter(0)):
        yield shard_id, (unpack(packed) for _, packed in shard_rows)


def coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive tables into batches of about :data:`RECORDS_PER_BATCH` records."""
    buffer, num_records = [], 0
    for table in tables:
        buffer.append(table)
        num_records += table.shape[1]
        if num_records >= RECORDS_PER_BATCH:
            yield np.concatenate(buffer, axis=1)
            buffer, num_records = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def hop_spans(num_shards: int, fan_out: int) -> list[int]:
    """Return the size of the shard range that each hop narrows a record to; the last is 1."""
    if fan_out < 2:
        raise ValueError(f"the fan-out must be at least 2, not {fan_out}")
    num_hops = 1
    while fan_out**num_hops < num_shards:
        num_hops += 1
    radix = bisect_left(range(fan_out), num_shards, key=lambda radix: radix**num_hops)
    return [radix**remaining_hops for remaining_hops in reversed(range(num_hops))]


def _route_hop(
    shard_ids: np.ndarray, table: np.ndarray, span: int, sender_id: int
) -> pa.RecordBatch:
    """Route records to their ranges of ``span`` shards; ``sender_id`` picks the shard in each."""
    if span == 1:
        return pack_by_shard(shard_ids, table)
    remainders = shard_ids % span
    return pack_by_shard(
        shard_ids - remainders + sender_id % span, np.vstack([table, remainders])
    )


def _route_first_hop(
    route_records: Callable[[Batches], RoutedRecords], span: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard_ids, table in route_records(batches):
        yield _route_hop(shard_ids, table, span, TaskContext.get().partitionId())


def _route_next_hop(
    reached: int, span: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard_id, tables in read_shards(batches):
        for table in coalesce_tables(tables):
            yield _route_hop(
                table[-1] + (shard_id - shard_id % reached), table[:-1], span, shard_id
            )


def send(
    df: DataFrame,
    route_records: Callable[[Batches], RoutedRecords],
    num_shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``route_records`` per partition and pack its output for :func:`repartition_by_shard`.

    A record's route depends only on its source partition and destination shard, not on the order
    in which rows arrive. Routing is therefore deterministic across task retries.
    """
    spans = hop_spans(num_shards, fan_out)
    packed = df.mapInArrow(
        partial(_route_first_hop, route_records, spans[0]), PACKED_SCHEMA
    )
    for previous_span, span in pairwise(spans):
        packed = repartition_by_shard(packed).mapInArrow(
            partial(_route_next_hop, previous_span, span), PACKED_SCHEMA
        )
    return packed
