"""Group equal n-grams across a corpus by shuffling packed arrays instead of one Spark row per n-gram.

An exchange has three steps, separated by shuffles:

1. *Summarize*: pre-aggregate a slice of documents into one entry per distinct n-gram and route each entry to a
   bucket. Even a hot key that appears in a third of the corpus reaches its bucket only once per slice.
2. *Answer*: each bucket sends back responses for the entries that have matches.
3. *Resolve*: each slice combines its responses with the state it saved in step 1 (its *notes*) into result rows.

The bucket count is chosen to keep buckets near ``BUCKET_ENTRIES``. All entries from one slice to one bucket are
packed into a single row, a *message*. With very many buckets, messages would shrink to single entries, so they
are routed through relays, each of which repacks the messages from a group of senders to a group of addresses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    sizes_to_offsets,
    ranges,
    runs,
    mix64,
    slice_batches,
    take,
)
from orderloom.llm.frames import get_shuffle_partitions

BUCKET_ENTRIES = 500_000
MAX_DIRECT_BUCKETS = 1 << 15

Columns = Sequence[np.ndarray]

_BYTES_PER_WORD = 6
_ROW_NUMBER_BITS = 33
_MESSAGE_SCHEMA = "address long, notes_of long, size long, payload binary"


class ExchangeSteps(Protocol):
    """The three steps of an exchange. All columns hold 64-bit integers.

    A slice's rows are sorted by id and have consecutive, globally unique row numbers starting at ``sender``.
    """

    note_columns: int
    answer_columns: int
    schema: str

    def summarize(
        self, docs: pa.RecordBatch, sender: int
    ) -> tuple[np.ndarray, Columns, Columns]:
        """Return each entry's bucketing hash, the entries, and the notes to pass to ``resolve``."""

    def answer(
        self, senders: np.ndarray, entries: Columns
    ) -> tuple[np.ndarray, Columns]:
        """Return the sender each response is addressed to, and the responses."""

    def resolve(self, sender: int, notes: Columns, responses: Columns) -> pa.Table:
        """Build the result rows for one slice."""


def _iter_equal_size_runs(sizes: np.ndarray) -> Iterator[tuple[slice, int]]:
    """Yield the row slice and message size for each run of equally sized messages."""
    offsets = sizes_to_offsets(sizes)
    for start, count in zip(*runs(sizes), strict=True):
        yield slice(offsets[start], offsets[start + count]), sizes[start]


def _pack_messages(
    addresses: np.ndarray, columns: Columns, notes_of: int | None = None
) -> pa.Table:
    """Pack rows into one message per address, as byte planes so that small integers compress well in the shuffle."""
    order = np.argsort(addresses, kind="stable")
    starts, sizes = runs(addresses[order])
    starts, sizes = take(np.argsort(sizes), starts, sizes)
    width = len(columns)
    values = (
        np.stack(take(order[ranges(starts, sizes)], *columns))
        .view(np.uint8)
        .reshape(width, -1, 8)
    )
    byte_planes = b"".join(
        values[:, rows].reshape(width, -1, size, 8).transpose(1, 0, 3, 2).tobytes()
        for rows, size in _iter_equal_size_runs(sizes)
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes * width * 8)),
        pa.py_buffer(byte_planes),
    ]
    return pa.table(
        {
            "address": addresses[order[starts]],
            "notes_of": pa.repeat(pa.scalar(notes_of, pa.int64()), len(sizes)),
            "size": sizes,
            "payload": pa.Array.from_buffers(
                pa.large_binary(), len(sizes), buffers
            ).cast(pa.binary()),
        }
    )


def _unpack_messages(messages: pa.Table, width: int | None = None) -> np.ndarray:
    """Unpack messages into columns. The column count ``width`` is required if ``messages`` may be empty."""
    sizes = messages["size"].to_numpy()
    payloads = messages["payload"]
    width = width or len(payloads[0].as_buffer()) // (8 * sizes[0])
    values = np.empty((width, sizes.sum(), 8), np.uint8)
    for rows, size in _iter_equal_size_runs(np.sort(sizes)):
        byte_planes = np.frombuffer(
            b"".join(payloads.filter(sizes == size).to_pylist()), np.uint8
        )
        values[:, rows] = (
            byte_planes.reshape(-1, width, 8, size)
            .transpose(1, 0, 3, 2)
            .reshape(width, -1, 8)
        )
    return values.view(np.int64).reshape(width, -1)


def _group_by_address(messages: DataFrame) -> GroupedData:
    """Group by address, assigning addresses to partitions round-robin. Hashing a few large groups would cause skew."""
    address = F.col("address")
    n_partitions = get_shuffle_partitions(messages)
    # The upper bits of a sender id hold its input partition id.
    partition_id = (
        (F.shiftright(address, _ROW_NUMBER_BITS) + address % (1 << _ROW_NUMBER_BITS))
        % n_partitions
    ).cast("int")
    return (
        messages.withColumn("task", partition_id)
        .repartitionById(n_partitions, "task")
        .groupBy("task", "address")
    )


def _apply_by_address(
    messages: DataFrame, handler: Callable[[int, np.ndarray], pa.Table]
) -> DataFrame:
    """Shuffle by address and apply ``handler`` to each group to produce new messages. Notes pass through unchanged."""

    def process_group(incoming: pa.Table) -> pa.Table:
        is_note = incoming["notes_of"].is_valid()
        notes = incoming.filter(is_note).drop_columns("task")
        if len(notes) == len(incoming):
            return notes
        outgoing = handler(
            incoming["address"][0].as_py(),
            _unpack_messages(incoming.filter(pc.invert(is_note))),
        )
        return pa.concat_tables([outgoing, notes.cast(outgoing.schema)])

    return _group_by_address(messages).applyInArrow(process_group, _MESSAGE_SCHEMA)


def _hash_bucket(key: int, n_buckets: int) -> int:
    return mix64(np.array([key]))[0] % n_buckets


def exchange(texts: DataFrame, steps: ExchangeSteps) -> DataFrame:
    """Run ``steps`` over ``texts`` (``doc_id``, ``text``). Bucket sizing assumes about one entry per word."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // (_BYTES_PER_WORD * BUCKET_ENTRIES) + 1, get_shuffle_partitions(texts)
    )
    # Relays form a square grid with one row per address group and one column per sender group.
    grid_size = math.isqrt(n_buckets) + 1 if n_buckets > MAX_DIRECT_BUCKETS else None

    def route_messages(
        source: int, addresses: np.ndarray, columns: Columns
    ) -> pa.Table:
        if not grid_size:
            return _pack_messages(addresses, columns)
        return _pack_messages(
            mix64(addresses) % grid_size * grid_size + _hash_bucket(source, grid_size),
            [addresses, *columns],
        )

    def relay_if_needed(messages: DataFrame) -> DataFrame:
        return (
            _apply_by_address(
                messages, lambda _, columns: _pack_messages(columns[0], columns[1:])
            )
            if grid_size
            else messages
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches):
            sender = docs["row_id"][0].as_py()
            hashes, entries, notes = steps.summarize(docs, sender)
            yield from route_messages(
                sender, hashes % n_buckets, [np.full(len(hashes), sender), *entries]
            ).to_batches()
            column_indices = np.repeat(
                np.arange(len(notes)), [len(column) for column in notes]
            )
            note_addresses = np.full(
                len(column_indices), _hash_bucket(sender, n_buckets)
            )
            yield from _pack_messages(
                note_addresses, [column_indices, np.concatenate(notes)], notes_of=sender
            ).to_batches()

    def answer_bucket(bucket: int, columns: np.ndarray) -> pa.Table:
        return route_messages(bucket, *steps.answer(columns[0], columns[1:]))

    def resolve_slice(messages: pa.Table) -> pa.Table:
        column_indices, values = _unpack_messages(
            messages.filter(messages["notes_of"].is_valid()), width=2
        )
        notes = [values[column_indices == i] for i in range(steps.note_columns)]
        responses = _unpack_messages(
            messages.filter(messages["notes_of"].is_null()), steps.answer_columns
        )
        return steps.resolve(messages["address"][0].as_py(), notes, responses)

    # Sort so that a task retried after an executor loss produces identical slices.
    numbered_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    responses = relay_if_needed(
        _apply_by_address(
            relay_if_needed(
                numbered_texts.mapInArrow(summarize_partition, _MESSAGE_SCHEMA)
            ),
            answer_bucket,
        )
    )
    by_sender = _group_by_address(
        responses.withColumn("address", F.coalesce("notes_of", "address"))
    )
    return by_sender.applyInArrow(resolve_slice, steps.schema)
