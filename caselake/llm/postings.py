"""Find the few duplicate hash keys in a very large set of postings, shuffling only a few bytes per key.

Postings are packed into packets and radix-partitioned into task-sized buckets, in passes of bounded fan-out. For a
hot key (one that is frequent within a chunk), a single posting goes to the key's bucket and the rest go to an
overflow bucket. This avoids bucket skew even when a third of the corpus shares a key.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caselake.llm.arrays import run_start_mask, run_lengths
from caselake.llm.packing import concat_columns, pack_columns, unpack

Columns = list[np.ndarray]

POSTINGS_PER_BUCKET = 1 << 20
FAN_OUT = 1024
# Hot key threshold. A bucket receives about FAN_OUT chunks, so a key below this count in each cannot skew it much.
FREQUENT = POSTINGS_PER_BUCKET // FAN_OUT
# Hash bits kept in addition to the bucket id. About 1 in 4,000 unique keys collides and is reported as a duplicate.
KEY_BITS = 32
PACKETS = "bucket long, packet binary"


def _find_repeated_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of keys occurring at least ``min_count`` times, and the same mask minus one occurrence per key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    meets_min_count = np.repeat(
        (lengths := run_lengths(is_run_start)) >= min_count, lengths
    )
    is_repeated, is_extra = np.zeros((2, len(keys)), bool)
    is_repeated[order[meets_min_count]] = True
    is_extra[order[meets_min_count & ~is_run_start]] = True
    return is_repeated, is_extra


def _to_packet_batch(rows: Sequence[tuple[int, bytes]]) -> pa.RecordBatch:
    buckets = [bucket for bucket, _ in rows]
    packets = [packet for _, packet in rows]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _partition_postings(columns: Columns, span: int) -> pa.RecordBatch:
    """Build one packet per ``span`` buckets. Extra postings of hot keys go to an overflow bucket with a negative id."""
    keys, is_split, *payload = columns
    is_hot, is_overflow = _find_repeated_keys(keys, FREQUENT)
    columns = [keys, is_split | is_hot, *payload]
    targets = np.where(is_overflow, -1, (keys >> KEY_BITS) // span)
    order = np.argsort(
        np.where(is_overflow, -1, targets % FAN_OUT).astype(np.int16), kind="stable"
    )
    rows = []
    for indices in np.split(order, np.flatnonzero(run_start_mask(targets[order])))[1:]:
        target = int(targets[indices[0]])
        packet = pack_columns(*(column[indices] for column in columns))
        rows.append((target if target >= 0 else -1 - zlib.crc32(packet), packet))
    return _to_packet_batch(rows)


def _repartition_packets(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, bucket_rows in groupby(rows, key=lambda row: row["bucket"]):
        buffer, n_buffered = [], 0
        for row in bucket_rows:
            if bucket < 0:
                yield _to_packet_batch([(bucket, row["packet"])])
                continue
            buffer.append(unpack(row["packet"]))
            n_buffered += len(buffer[-1][0])
            if n_buffered >= POSTINGS_PER_BUCKET:
                yield _partition_postings(concat_columns(buffer), span)
                buffer, n_buffered = [], 0
        if buffer:
            yield _partition_postings(concat_columns(buffer), span)


def find_repeated_postings(
    df: DataFrame,
    extract_postings: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    column_names: Sequence[str],
    expected_count: int,
    postprocess: Callable[[Columns, np.ndarray], Columns] = lambda columns, _: columns,
) -> DataFrame:
    """Return the key and payload of postings whose hash occurs more than once, as long columns named ``column_names``.

    ``extract_postings`` converts batches of ``df`` into chunks of postings: a column of unsigned 64-bit hashes followed
    by the payload columns. ``expected_count`` estimates the number of postings and is only used to size the buckets.
    Equal hashes get equal keys and there are no false negatives, but key collisions cause a few false positives, so
    callers must verify matches.

    ``postprocess`` optionally transforms each bucket's postings before they are returned. It receives all postings of
    a key together, except for hot keys, which are split across tasks and flagged by the mask in its second argument.
    """
    n_buckets = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(expected_count / POSTINGS_PER_BUCKET),
    )
    spans = [1]
    while n_buckets > spans[0] * FAN_OUT:
        spans.insert(0, spans[0] * FAN_OUT)

    def extract_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, *columns in extract_postings(batches):
            keys = (hashes % np.uint64(n_buckets << KEY_BITS)).astype(np.int64)
            yield _partition_postings(
                [keys, np.zeros(len(keys), bool), *columns], spans[0]
            )

    def select_repeated(bucket: pa.Table) -> pa.Table:
        keys, is_split, *columns = concat_columns(
            [unpack(packet) for packet in bucket["packet"].to_pylist()]
        )
        indices = np.flatnonzero((is_split > 0) | _find_repeated_keys(keys, 2)[0])
        is_split = np.isin(keys[indices], keys[is_split > 0])
        return pa.table(
            postprocess([column[indices] for column in (keys, *columns)], is_split),
            list(column_names),
        )

    packets = df.mapInArrow(extract_and_partition, PACKETS)
    for span in spans[1:]:
        # Sort for determinism: a retried task must build the same chunks, or different postings would overflow.
        shuffled = packets.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "packet"
        )
        packets = shuffled.mapInArrow(partial(_repartition_packets, span), PACKETS)
    return packets.groupBy("bucket").applyInArrow(
        select_repeated, ", ".join(f"{name} long" for name in column_names)
    )
