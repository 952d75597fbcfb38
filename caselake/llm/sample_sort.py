"""Distributed sample sort that derives records from blocks and returns a value per record instead of sorted data.

Each block ranks and deduplicates its records before the shuffle, so a frequent record cannot skew a range partition.
Each range replies to each block in the order the records were sent, so record positions need not be shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caselake.llm.packing import concat_columns, pack_columns, unpack
from caselake.llm.work import Workspace

Columns = list[np.ndarray]

RECORDS_PER_SAMPLE = 8192
SAMPLES_PER_RANGE = 32
PACKETS = "group long, range long, block long, packet binary"
PACKET_FIELDS = pa.schema(
    {
        "group": pa.int64(),
        "range": pa.int64(),
        "block": pa.int64(),
        "packet": pa.binary(),
    }
)


def _ranks_in_range(_: Columns, ranks: np.ndarray) -> tuple[Columns, np.ndarray]:
    return [ranks], np.array([ranks.max(initial=-1) + 1])


def _ranks_in_group(answers: list[Columns], sizes: list[np.ndarray]) -> np.ndarray:
    offsets = np.cumsum([0, *(size[0] for size in sizes)])
    return np.concatenate(
        [ranks + offset + 1 for (ranks,), offset in zip(answers, offsets, strict=False)]
    )


@dataclass(frozen=True)
class SortSpec:
    """Callbacks that define a sort and its output. The default output is each record's 1-based dense rank in its group.

    ``records`` extracts a block's records as columns, and ``rank`` computes 0-based dense ranks for any such records.
    Of equal records in a block, only the first is sent and the rest share its result. ``answer`` takes the records
    of one range and their ranks, and returns per-record result columns and a small summary of the range. ``combine``
    merges a block's results and the summaries, both in range order, into one value per record sent.
    """

    records: Callable[[Mapping], Columns]
    rank: Callable[[Columns], np.ndarray]
    answer: Callable[[Columns, np.ndarray], tuple[Columns, np.ndarray]] = (
        _ranks_in_range
    )
    combine: Callable[[list[Columns], list[np.ndarray]], np.ndarray] = _ranks_in_group

    def prepare(self, block: Mapping) -> pa.Table:
        """Return the block as a single-row table with a ``sample`` of its records for computing splitters."""
        records = self.records(block)
        num_records = len(records[0])
        indices = np.random.default_rng(block["block"]).integers(
            max(num_records, 1), size=-(-num_records // RECORDS_PER_SAMPLE)
        )
        return pa.Table.from_pylist(
            [
                {
                    **block,
                    "sample": pack_columns(*(column[indices] for column in records)),
                }
            ]
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _first_index_per_rank(ranks: np.ndarray) -> np.ndarray:
    first_indices = np.full(ranks.max(initial=-1) + 1, len(ranks))
    np.minimum.at(first_indices, ranks, np.arange(len(ranks)))
    return first_indices


def _compute_splitters(blocks: DataFrame, spec: SortSpec) -> DataFrame:
    """Return the splitter records that partition each group into ranges small enough for one task."""

    def select_splitters(samples: pa.Table) -> pa.Table:
        records = concat_columns(
            [unpack(sample) for sample in samples["sample"].to_pylist()]
        )
        indices = _first_index_per_rank(spec.rank(records))[
            SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
        ]
        return pa.table(
            {
                "group": samples["group"][:1],
                "splitters": [pack_columns(*(column[indices] for column in records))],
            }
        )

    return (
        blocks.select("group", "sample")
        .groupBy("group")
        .applyInArrow(select_splitters, "group long, splitters binary")
    )


def sort_blocks(
    blocks: DataFrame,
    spec: SortSpec,
    receivers: DataFrame,
    build_output: Callable[[dict, np.ndarray], pa.Table],
    schema: str,
    workspace: Workspace,
) -> DataFrame:
    """Sort the records of all prepared ``blocks`` within each ``group``.

    ``receivers`` has one row per ``block``. ``build_output`` is called with that row and the value computed for each
    of the block's records, and returns rows matching ``schema``.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            records = spec.records(row)
            num_records = len(records[0])
            ranks = spec.rank(concat_columns([records, unpack(row["splitters"])]))
            first_indices = _first_index_per_rank(ranks)
            send_offsets = np.cumsum(first_indices < num_records) - (
                first_indices < num_records
            )
            indices_by_range = np.split(
                first_indices[first_indices < num_records],
                send_offsets[ranks[num_records:]],
            )
            packets = [
                pack_columns(*(column[indices] for column in records))
                for indices in indices_by_range
            ]
            # The last packet maps each record to its deduplicated index. It uses a negative range id unique to the block.
            packets.append(pack_columns(send_offsets[ranks[:num_records]]))
            range_ids = [*range(len(indices_by_range)), -1 - row["block"]]
            num_packets = len(packets)
            yield pa.record_batch(
                [
                    [row["group"]] * num_packets,
                    range_ids,
                    [row["block"]] * num_packets,
                    packets,
                ],
                PACKET_FIELDS,
            )

    def process_range(received: pa.Table) -> pa.Table:
        if received["range"][0].as_py() < 0:
            return received
        parts = [unpack(packet) for packet in received["packet"].to_pylist()]
        records = concat_columns(parts)
        ends = np.cumsum([len(part[0]) for part in parts])
        answers, summary = spec.answer(records, spec.rank(records))
        replies = zip(*(np.split(column, ends[:-1]) for column in answers), strict=True)
        return received.drop_columns("packet").append_column(
            "packet", [[pack_columns(summary, *reply) for reply in replies]]
        )

    def gather(receiver: pa.Table, replies: pa.Table) -> pa.Table:
        (inverse_indices,), *answers = map(
            unpack, replies.sort_by("range")["packet"].to_pylist()
        )
        values = spec.combine(
            [columns for _, *columns in answers], [summary for summary, *_ in answers]
        )
        return build_output(receiver.to_pylist()[0], values[inverse_indices])

    requests_df = blocks.join(
        workspace.store(_compute_splitters(blocks, spec)), "group"
    ).mapInArrow(scatter, PACKETS)
    replies_df = requests_df.groupBy("group", "range").applyInArrow(
        process_range, PACKETS
    )
    return (
        receivers.groupBy("block")
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(gather, schema)
    )
