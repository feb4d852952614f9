"""Near-duplicate detection with SimHash.

Fingerprints are computed map-side, so clustering shuffles only ids and 64-bit hashes. Identical
fingerprints are deduplicated first, and ``hamming_trie`` builds the edges between the distinct ones.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    positions_within_segments,
    reduce_segments,
    text_or_empty,
    with_arrow_columns,
)
from rosterlake.llm.components import (
    connected_components,
    with_component,
    with_component_id,
)
from rosterlake.llm.hamming_trie import build_hamming_edges
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import latest_per_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SPACE = ord(" ")
# Lookup table that lowercases A-Z and maps all ASCII whitespace to a space.
_NORMAL_BYTES = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8
)
# Each addition counts four hash bits in separate 16-bit lanes. The batch size prevents lane overflow.
_LANE_MASK = 0x0001_0001_0001_0001
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized, space-terminated words, shingle start and end offsets, and shingle counts per text."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(_NORMAL_BYTES[data], offsets[1:], _SPACE)
    in_word = data != _SPACE
    is_word_end = np.append(False, in_word[:-1]) & ~in_word
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    data = data[in_word | is_word_end]
    word_starts = np.append(0, np.flatnonzero(data == _SPACE) + 1)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word_indices = np.repeat(
        word_offsets[:-1], shingle_counts
    ) + positions_within_segments(shingle_counts)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    return (
        data.tobytes(),
        word_starts[first_word_indices],
        word_starts[first_word_indices + widths] - 1,
        shingle_counts,
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    normalized, starts, ends, shingle_counts = _extract_shingles(texts, shingle_words)
    offsets = lengths_to_offsets(shingle_counts)
    bit_counts = np.zeros((len(texts), 4, 16), np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalized[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
        )
        text_start = np.searchsorted(offsets, batch_start, side="right") - 1
        text_stop = np.searchsorted(offsets, batch_start + len(hashes))
        batch_offsets = np.clip(
            offsets[text_start : text_stop + 1] - batch_start, 0, len(hashes)
        )
        for bit in range(16):
            lane_sums = reduce_segments(
                np.add, hashes >> bit & _LANE_MASK, batch_offsets
            )
            bit_counts[text_start:text_stop, :, bit] += (
                lane_sums.astype("<u8").view("<u2").reshape(-1, 4)
            )
    is_set = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(is_set, bitorder="little").view("<i8")


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each full text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting every occurrence
    of a shingle. Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words get fingerprint zero.
    """
    return with_arrow_columns(
        docs,
        "fingerprint long",
        lambda texts: [_compute_simhashes(texts, shingle_words)],
        text_or_empty(),
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    return connected_components(
        materialize(build_hamming_edges(distinct_fingerprints, max_distance))
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts
    have fingerprint zero and are clustered like any other. Duplicate rows are preserved. The minimum skips
    null ids, so ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        with_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    )
    clustered = with_component_id(
        fingerprints, "fingerprint", _cluster_fingerprints(fingerprints, max_distance)
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` component: the one with the minimum id.

    Ties on id are broken by checksums of the text and of the full row.
    """
    checksum_exprs = {
        "id_checksum": "xxhash64(doc_id)",
        "text_checksum": "xxhash64(text)",
    }
    rows = docs.select(
        "doc_id", "text", *alias_columns(**checksum_exprs, row=F.struct("*"))
    )
    fingerprints = materialize(
        with_simhash(rows, shingle_words).select(
            "doc_id", *checksum_exprs, "fingerprint"
        )
    )
    canonical_keys = (
        with_component(
            fingerprints,
            "fingerprint",
            _cluster_fingerprints(fingerprints, max_distance),
        )
        .groupBy("component")
        .agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", *checksum_exprs)).alias(
                "least"
            )
        )
        .select(*(f"least.{name}" for name in checksum_exprs))
    )
    deduplicated = latest_per_key(
        rows.select("row", *checksum_exprs),
        list(checksum_exprs),
        ["xxhash64(string(row))"],
    )
    return deduplicated.join(canonical_keys, list(checksum_exprs), "left_semi").select(
        "row.*"
    )
