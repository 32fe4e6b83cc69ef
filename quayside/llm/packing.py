"""Packing documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are
packed longest first, each into the open sequence with the least free space that fits it. They are
hash-partitioned into groups of a few thousand that are packed independently. This shuffles the
corpus, bounds task memory and wastes at most about one sequence per group.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from quayside.llm.batches import to_bytes_list, iter_run_slices, slices
from quayside.llm.bpe import BytePairCodec
from quayside.llm.bpe_prefixes import ID_BYTES
from quayside.operators.sizing import shuffle_partitions
from quayside.workers import ship_package

_CHUNK_INT_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _CHUNK_INT_COLUMNS), ("ids", pa.binary())]
)


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = 4096,
    eos_id: int = 2,
    keep_ids: bool = True,
    group_size: int = 6000,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and pack them into sequences, returning one row per chunk.

    Each row has ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    its ``offset`` in that sequence, plus the token ``ids`` if ``keep_ids`` is set. Other columns are
    dropped. Null or empty text produces only the EOS token, duplicate rows are each packed, and empty
    input gives empty output. Length ties are broken by hash, so the result does not depend on
    partitioning. ``docs`` is counted first and should be materialized.
    """
    ship_package(docs.sparkSession)
    num_groups = max(ceil(docs.count() / group_size), 1)
    schema = (
        ", ".join(f"{name} long" for name in _CHUNK_INT_COLUMNS)
        + ", ids binary" * keep_ids
    )
    chunk_fn = partial(_chunk_documents, codec, capacity, eos_id, keep_ids)
    chunks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_fn, schema
    )
    chunk_hash = xxhash64("doc_id", "start", "ids_crc32")
    bucketed = chunks.withColumn("group", pmod(chunk_hash, lit(num_groups)).cast("int"))
    num_partitions = min(num_groups, shuffle_partitions(docs))
    sorted_chunks = bucketed.repartitionById(
        num_partitions, "group"
    ).sortWithinPartitions("group", chunk_hash, *_CHUNK_INT_COLUMNS)
    pack_fn = partial(_pack_chunks, capacity, num_groups, 3 * group_size // 2)
    packed = sorted_chunks.mapInArrow(
        pack_fn, f"{schema}, sequence_id long, offset long"
    )
    return packed.select(
        *_CHUNK_INT_COLUMNS, "sequence_id", "offset", *["ids"] * keep_ids
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``n_tokens`` before padding and chunk ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = array_sort(collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = substring(
        lit(struct.pack("<I", pad_id) * capacity),
        lit(1),
        (pad_length * ID_BYTES).cast("int"),
    )
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each chunk a 0-based sequence id and an offset. Lengths must be between 1 and ``capacity``."""
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    open_sequences = _CapacitySegmentTree(capacity)
    num_sequences = 0
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence_id, free_space = open_sequences.take_tightest(lengths[index]) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[index], offsets[index] = sequence_id, capacity - free_space
        if free_space > lengths[index]:
            open_sequences.put(sequence_id, free_space - lengths[index])
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """Segment tree of open sequences indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._sequences = defaultdict(list)

    def put(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and free space, or None if nothing fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        sequence_id = self._sequences[free_space].pop()
        self._update(free_space)
        return sequence_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free_space = free_space if self._sequences[free_space] else 0
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            node, max_free_space = node // 2, max(
                max_free_space, self._most_room[node ^ 1]
            )


def _chunk_documents(
    codec: BytePairCodec,
    capacity: int,
    eos_id: int,
    keep_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    eos_bytes = struct.pack("<I", eos_id)
    schema = (
        _CHUNK_SCHEMA if keep_ids else _CHUNK_SCHEMA.remove(len(_CHUNK_INT_COLUMNS))
    )
    for documents in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    ):
        chunks = []
        encoded = codec.vocabulary.encode(documents["text"])
        for doc_id, text_ids in zip(
            documents["doc_id"].to_pylist(), to_bytes_list(encoded), strict=True
        ):
            ids = text_ids + eos_bytes
            for start in range(0, len(ids) // ID_BYTES, capacity):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                chunks.append(
                    (
                        doc_id,
                        start,
                        len(chunk) // ID_BYTES,
                        zlib.crc32(chunk),
                        len(ids) // ID_BYTES,
                        chunk,
                    )
                )
        yield pa.record_batch(
            list(zip(*chunks, strict=True))[: len(schema)], schema=schema
        )


def _pack_chunks(
    capacity: int, num_groups: int, max_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each group's chunks. Sequence ids are interleaved across groups, so they are unique without coordination."""
    sub_batches = (
        batch[run]
        for batch in batches
        for run in iter_run_slices(batch["group"].to_numpy())
    )
    for group_id, group_batches in groupby(
        sub_batches, lambda sub_batch: sub_batch["group"][0].as_py()
    ):
        num_sequences = 0
        for chunks in _rebatch_tables(max_rows, group_batches):
            sequence_ids, offsets = best_fit_decreasing(
                chunks["length"].to_pylist(), capacity
            )
            packed = chunks.append_column(
                "sequence_id",
                [(np.array(sequence_ids) + num_sequences) * num_groups + group_id],
            )
            yield from packed.append_column("offset", [offsets]).drop_columns(
                "group"
            ).to_batches(1024)
            num_sequences += max(sequence_ids) + 1


def _rebatch_tables(
    max_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield tables of at most ``max_rows`` rows, to bound memory when long or duplicate documents skew a group."""
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) > max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        buffer = table.to_batches()
    yield pa.Table.from_batches(buffer)
