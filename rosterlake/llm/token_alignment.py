"""Alignment of two tokenizers' output on the same texts, for cross-tokenizer distillation.

Each text is split into groups at the byte offsets where both tokenizers end a token. Tasks find these
offsets in Arrow by flattening the id lists, taking the cumulative sum of token lengths within each text,
and hash-joining the two sides on text and end offset. No shuffle is needed.

Token ids are packed as in ``bpe``, alongside one flag byte per token: 1 if it is the last in its group.
"""

from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concatenate_segments,
    flatten_bytes,
    iter_slices_by_bytes,
    text_or_empty,
    with_arrow_columns,
)
from rosterlake.llm.bpe import TOKEN_ID_DTYPE
from rosterlake.llm.token_streams import Encoder

ALIGNMENT_COLUMNS = ["ids_a", "ids_b", "closes_a", "closes_b"]

# Limit the text per join so that its hash table fits in the CPU cache.
_CONCAT_BATCH_BYTES = 2**18


class Groups(NamedTuple):
    """Dictionary-encoded alignment groups for a batch of texts.

    ``a`` and ``b`` hold the token ids of each distinct group, or kind. ``kinds`` has the dictionary index of
    every group in order, and ``bounds`` has each text's offsets into ``kinds``.
    """

    kinds: np.ndarray
    bounds: np.ndarray
    a: pa.Array
    b: pa.Array

    @classmethod
    def of(cls, aligned: pa.RecordBatch) -> "Groups":
        """Build the groups from a batch with the ``ALIGNMENT_COLUMNS``."""
        packed_groups = []
        for side in "ab":
            (ids, _), (end_flags, token_offsets) = flatten_bytes(
                aligned[f"ids_{side}"]
            ), flatten_bytes(aligned[f"closes_{side}"])
            group_ends = np.flatnonzero(end_flags.view(bool)) + 1
            packed_groups.append(
                to_binary_array(ids.view(TOKEN_ID_DTYPE), np.append(0, group_ends))
            )
        separator = pa.scalar(b"\xff" * TOKEN_ID_DTYPE.itemsize, pa.large_binary())
        encoded_groups = pc.binary_join_element_wise(
            *packed_groups, separator
        ).dictionary_encode()
        kinds = encoded_groups.indices.to_numpy()
        representative_rows = np.empty(len(encoded_groups.dictionary), np.int64)
        representative_rows[kinds] = np.arange(len(kinds))
        group_offsets = np.searchsorted(group_ends, token_offsets, side="right")
        return cls(
            kinds,
            group_offsets,
            *(
                _unpack_token_ids(side.take(representative_rows))
                for side in packed_groups
            ),
        )

    def links(self) -> pa.Table:
        """Return the linked (``id_a``, ``id_b``) pairs of each ``kind``, with their multiplicity in ``times``.

        Ids are aggregated before the join, so a long run of one token produces a single row.
        """

        def count_tokens(id_lists: pa.Array, side: str) -> pa.Table:
            tokens = pa.table(
                {
                    "kind": pc.list_parent_indices(id_lists).cast("int32"),
                    f"id_{side}": id_lists.flatten(),
                }
            )
            counts = tokens.group_by(tokens.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            return counts.rename_columns({"count_all": f"times_{side}"})

        pairs = count_tokens(self.a, "a").join(
            count_tokens(self.b, "b"), "kind", join_type="inner", use_threads=False
        )
        pair_counts = pc.multiply(pairs["times_a"], pairs["times_b"])
        return pairs.select(["kind", "id_a", "id_b"]).append_column(
            "times", pair_counts
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each text's groups serialized as ``a1,a2|b1;a3|b2,b3``, or "" if it has none."""
        a, b = (
            pc.binary_join(id_lists.cast(pa.list_(pa.string())), ",")
            for id_lists in (self.a, self.b)
        )
        serialized = pc.binary_join_element_wise(a, "|", b, ";", "").cast(
            pa.large_binary()
        )
        data, offsets = flatten_bytes(
            concatenate_segments(serialized.take(self.kinds), self.bounds)
        )
        return [
            sha256(data[start : stop - 1]).hexdigest() if start < stop else ""
            for start, stop in pairwise(offsets)
        ]


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed)
    return pa.LargeListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE)
    )


def _decode_tokens(packed: pa.Array, encoder: Encoder) -> pa.Array:
    id_lists = _unpack_token_ids(packed)
    return concatenate_segments(
        encoder.spellings.take(id_lists.values), id_lists.offsets.to_numpy()
    )


def _compute_token_end_offsets(id_lists: pa.Array, encoder: Encoder) -> pa.Table:
    """Return each token's text index and its end byte offset within that text."""
    text_indices = pc.list_parent_indices(id_lists)
    lengths = (
        pc.binary_length(encoder.spellings)
        .cast("int64")
        .take(pc.list_flatten(id_lists))
    )
    byte_offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(lengths)])
    return pa.table(
        {
            "text": text_indices,
            "end": pc.subtract(
                byte_offsets[1:], byte_offsets.take(id_lists.offsets).take(text_indices)
            ),
        }
    )


def _align_batch(
    prefixed_texts: pa.Array, ids: list[pa.Array], encoders: tuple[Encoder, Encoder]
) -> list[pa.Array]:
    """Compute the ``ALIGNMENT_COLUMNS`` for space-prefixed texts, given the packed ids from both encoders."""
    is_lossless = pc.and_(
        *(
            pc.equal(_decode_tokens(*side), prefixed_texts)
            for side in zip(ids, encoders)
        )
    )
    ids = [
        pc.if_else(is_lossless, packed, pa.scalar(b"", packed.type)) for packed in ids
    ]
    id_lists = list(map(_unpack_token_ids, ids))
    ends_a, ends_b = (
        _compute_token_end_offsets(side_ids, encoder).append_column(
            side, pa.array(np.arange(len(side_ids.values)))
        )
        for side, side_ids, encoder in zip("ab", id_lists, encoders)
    )
    shared_ends = ends_b.join(
        ends_a, ["text", "end"], join_type="inner", use_threads=False
    )
    end_flags = []
    for side, side_ids in zip("ab", id_lists):
        flags = np.zeros(len(side_ids.values), np.uint8)
        flags[shared_ends[side].to_numpy()] = 1
        end_flags.append(to_binary_array(flags, side_ids.offsets.to_numpy()))
    return [*ids, *end_flags]


def align_tokens(docs: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Add the token ids ``ids_a`` and ``ids_b`` and the end-of-group flags ``closes_a`` and ``closes_b``.

    Each full text is tokenized with a leading space. Its k-th group ends at the k-th set flag on each side,
    and both sides decode to the same bytes. A text gets no tokens if it is null or empty, or if it does not
    round-trip exactly through both tokenizers. Only ``text`` is read, so nulls in other columns and duplicate
    rows are allowed. Existing columns with the output names are overwritten, and all others are preserved.
    Empty input produces empty output.
    """

    def align(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        prefixed_texts = to_binary_array(
            np.insert(data, offsets[:-1][is_nonempty], ord(" ")),
            offsets + lengths_to_offsets(is_nonempty),
        )
        ids = [a.encode(prefixed_texts), b.encode(prefixed_texts)]
        chunks = [
            _align_batch(prefixed_texts[rows], [side[rows] for side in ids], (a, b))
            for rows in iter_slices_by_bytes(prefixed_texts, _CONCAT_BATCH_BYTES)
        ]
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    return with_arrow_columns(
        docs,
        ", ".join(f"{name} binary" for name in ALIGNMENT_COLUMNS),
        align,
        text_or_empty(),
    )
