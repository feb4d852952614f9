"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document longer than the sequence capacity is first split into full-length pieces. The remaining
pieces are assigned, longest first, to the open sequence with the least free space that fits them.

Documents are hash-partitioned into pools of a few thousand, and each pool is packed independently.
This mixes sources and duplicates, makes the result independent of the input partitioning, and costs
about half a sequence of padding per pool. Only skewed document IDs, with enough rows to fill a task,
are also salted by input partition. Texts are shuffled once, before tokenization, because they are
smaller than their token IDs.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    positions_within_segments,
    iter_slices_by_bytes,
    text_or_empty,
)
from rosterlake.llm.bpe import TOKEN_ID_DTYPE, Vocabulary

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class CapacitySegmentTree:
    """A max segment tree that indexes open sequences by their free space."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        """Add a sequence that can hold ``free_space`` more tokens."""
        self._by_room[free_space].append(sequence_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its ID and free space, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        sequence_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._set_leaf(free_space, 0)
        return sequence_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence ID and offset. Pieces of equal length are placed in input order."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = CapacitySegmentTree(capacity)
    num_sequences = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist()
    ):
        sequence_id, free_space = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            capacity - free_space,
        )
        open_sequences.add(sequence_id, free_space - length)
    return sequence_ids, offsets


def _split_into_pieces(
    doc_ids: pa.Array, packed_ids: pa.Array, capacity: int, end_id: int
) -> pa.Table:
    """Append ``end_id`` to each document's token IDs and split them into pieces of at most ``capacity``."""
    data, bounds = flatten_bytes(packed_ids)
    bounds = bounds // TOKEN_ID_DTYPE.itemsize
    token_ids = np.insert(data.view(TOKEN_ID_DTYPE), bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = positions_within_segments(piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )


def _pack_pieces(
    piece_tables: Iterator[pa.Table], capacity: int, max_buffered_pieces: int
) -> Iterator[pa.Table]:
    """Yield full pieces immediately, and buffer partial ones until the buffer fills or the input ends."""
    buffer: list[pa.Table] = []
    for pieces in piece_tables:
        is_full = pieces["length"].to_numpy() == capacity
        yield pieces.filter(is_full)
        buffer.append(pieces.filter(~is_full))
        if sum(map(len, buffer)) >= max_buffered_pieces:
            yield pa.concat_tables(buffer)
            buffer = []
    if buffer:
        yield pa.concat_tables(buffer)


def _split_batches_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["pool"].to_numpy(), prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], None]):
            docs = batch[start:stop]
            yield from (
                docs[row_slice] for row_slice in iter_slices_by_bytes(docs["text"])
            )


def _skew_salt(docs: DataFrame, skew_threshold: int) -> Column:
    """Return the input partition ID for rows with a skewed ``doc_id``, and null for all others.

    A ``doc_id``, including null, is skewed if it has more than ``skew_threshold`` rows.
    Unlike a random salt, the partition ID is stable across task retries.
    """
    id_hash = F.xxhash64("doc_id")
    skewed_keys = docs.groupBy(id_hash).count().filter(F.col("count") > skew_threshold)
    return F.when(
        id_hash.isin([key for key, _ in skewed_keys.collect()]), F.spark_partition_id()
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int,
    end_id: int,
    documents_per_pool: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens`` tokens.
    A piece stores ``length`` tokens beginning at ``start`` as packed ``ids``, and is located at
    ``offset`` in sequence ``sequence_id``. Pieces are contiguous within a sequence, and every token
    belongs to exactly one piece regardless of text length. For very long documents such as books,
    lower ``documents_per_pool`` so that there are enough pools to keep the cluster busy.

    A null or empty text produces only ``end_id``. Rows with a null or duplicate ``doc_id`` are all
    packed. Pieces of equal length are placed in ``doc_id`` order. Other columns are ignored, and
    empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    num_rows = docs.count()
    num_pools = max(1, ceil(num_rows / documents_per_pool))
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Only about num_partitions IDs at most can exceed this threshold, so they are safe to collect.
    salt = _skew_salt(docs, num_rows // num_partitions)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in groupby(
            _split_batches_by_pool(batches), lambda batch: batch["pool"][0].as_py()
        ):
            piece_tables = (
                _split_into_pieces(
                    batch["doc_id"], vocabulary.encode(batch["text"]), capacity, end_id
                )
                for batch in pool_batches
            )
            num_emitted = 0
            for pieces in _pack_pieces(piece_tables, capacity, 2 * documents_per_pool):
                sequence_ids, offsets = best_fit_decreasing(
                    pieces["length"].to_numpy(), capacity
                )
                pieces = pieces.append_column(
                    "sequence_id",
                    pa.array((num_emitted + sequence_ids) * num_pools + pool_id),
                )
                pieces = pieces.append_column("offset", pa.array(offsets))
                yield from pieces.take(np.lexsort([offsets, sequence_ids])).to_batches()
                num_emitted += sequence_ids.max(initial=-1) + 1

    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text", salt), F.lit(num_pools))
        )
        .repartitionById(num_partitions, (F.col("pool") % num_partitions).cast("int"))
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(
            pack_partition,
            f"doc_id {docs.select('doc_id').dtypes[0][1]}, {_PIECE_SCHEMA}",
        )
    )


def training_sequences(pieces: DataFrame, *, capacity: int, pad_id: int) -> DataFrame:
    """Return each sequence's packed ``ids``, padded to ``capacity``, and its ``piece_lengths`` for masking."""
    padding = pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            *alias_columns(
                ids=F.rpad(
                    concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, F.lit(padding)
                ),
                piece_lengths="pieces.length",
            ),
        )
    )
