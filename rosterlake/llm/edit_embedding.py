"""Locality-sensitive fingerprints for edit distance, based on the CGK embedding.

At each step, a random walk over a text emits the current character, then stays or advances according to
a coin flip that depends only on the step and the character. All texts share the same coin flips, so two
walks misaligned by an edit soon resynchronise, and edit distance maps to the Hamming distance between
their outputs (Chakraborty, Goldenberg and Koucky, STOC 2016).

A fingerprint holds one-byte samples from several walks over the full text. Steps are chosen by reservoir
sampling with shared randomness: each sample is uniform over a walk of any length, and walks of similar
length mostly sample the same steps. The fraction of matching bytes therefore estimates the fraction of
matching steps in the longer walk.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.batches import to_binary_array, lengths_to_offsets, text_or_empty

# Sentinel appended to each text. All character classes are below this value.
_END_MARKER = 255
_CHAR_BATCH_SIZE = 2**7
_MAX_WALK_LENGTH = 2**34


def to_character_classes(text: str) -> np.ndarray:
    """Map each code point to a character class in [0, 255)."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") % _END_MARKER


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all character classes, with an end marker after each text, plus each text's start offset and length."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths + 1)
    symbols = np.full(offsets[-1], _END_MARKER, np.uint8)
    for text, start, stop in zip(texts, offsets, offsets[1:] - 1):
        symbols[start:stop] = to_character_classes(text.as_py())
    return symbols, offsets[:-1], lengths


def _searchsorted_columns(
    sorted_values: np.ndarray, columns: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the values at or below the limit in each selected ascending column, using binary search."""
    counts = np.zeros(len(columns), np.intp)
    stride = len(sorted_values)
    while stride := stride // 2:
        counts += stride * (sorted_values[counts + (stride - 1), columns] <= limits)
    return counts


class WalkRandomState(NamedTuple):
    """Random state shared by the walks over all texts."""

    # Circular array of 65,536 coin flips. At step t, walk w advances past class c if coin t + phases[c, w] is set.
    coins: np.ndarray
    phases: np.ndarray
    # Reservoir replacement schedule, sorted by step. Rows are (step, walk, sample, salt, next replacement step).
    replacements: np.ndarray

    def stays(self) -> np.ndarray:
        """Return, for each coin position, how many steps a walk arriving there spends on the same character."""
        positions = np.arange(len(self.coins))
        advance_positions = np.flatnonzero(np.tile(self.coins, 2))
        return (
            advance_positions[np.searchsorted(advance_positions, positions)]
            - positions
            + 1
        ).astype(np.uint16)


class EditEmbedding(NamedTuple):
    """A CGK embedding configured by its number of walks, samples per walk, samples per LSH band and random seed."""

    walks: int = 16
    samples: int = 16
    band_width: int = 8
    seed: int = 0

    @property
    def size(self) -> int:
        """The fingerprint size in bytes."""
        return self.walks * self.samples

    def with_fingerprint(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add or replace the binary ``<prefix>fingerprint`` column, computed from the full ``<prefix>text``.

        Null or empty text gives an all-zero fingerprint. Only the text is read, so identical texts have identical
        fingerprints, other columns may be null and rows may be duplicated. Empty input produces empty output.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            sampled = self.sample_walks(texts)
            return to_binary_array(
                sampled.ravel(), np.arange(len(texts) + 1) * self.size
            ).cast(pa.binary())

        text = text_or_empty(f"{prefix}text")
        return df.withColumn(
            f"{prefix}fingerprint", F.arrow_udf(compute_fingerprints, "binary")(text)
        )

    def compare(self, pairs: DataFrame, prefix: str) -> DataFrame:
        """Compare each row's ``fingerprint`` with its ``<prefix>_fingerprint``.

        Adds ``near_<prefix>``, the fraction of matching bytes, and ``<prefix>_is_candidate``, which is true
        if the fingerprints share a band.
        """
        left_col = "fingerprint"
        right_col = f"{prefix}_fingerprint"
        matches_sql = f"filter(sequence(1, {self.size}), at -> substr({left_col}, at, 1) = substr({right_col}, at, 1))"
        return pairs.withColumns(
            {
                f"near_{prefix}": F.size(F.expr(matches_sql)) / self.size,
                f"{prefix}_is_candidate": F.arrays_overlap(
                    self.bands(left_col), self.bands(right_col)
                ),
            }
        )

    def bands(self, fingerprint: Column | str) -> Column:
        """Return one LSH bucket key per band. Texts that share a key are candidates for verification."""
        starts = range(1, self.size + 1, self.band_width)
        return F.array(
            *(
                F.xxhash64(
                    F.lit(start), F.substring(fingerprint, start, self.band_width)
                )
                for start in starts
            )
        )

    def randomness(self) -> WalkRandomState:
        """Generate the coin flips and reservoir replacement schedule from the seed."""
        rng = np.random.PCG64(self.seed)
        coins = rng.random_raw(2**16) % 2 == 1
        phases = rng.random_raw((256, self.walks)).astype(np.uint16)
        replacements = []
        for walk, sample in np.ndindex(self.walks, self.samples):
            step = 0
            while step < _MAX_WALK_LENGTH:
                draw = int(rng.random_raw())
                next_step = min(((step + 1) << 64) // (draw + 1), _MAX_WALK_LENGTH)
                replacements.append((step, walk, sample, draw % 256, next_step))
                step = next_step
        return WalkRandomState(coins, phases, np.array(sorted(replacements)))

    def sample_walks(self, texts: pa.Array) -> np.ndarray:
        """Return samples indexed by (text, walk, sample), vectorizing each character position over texts and walks."""
        symbols, starts, lengths = _encode_symbols(texts)
        random_state = self.randomness()
        dwell_steps = random_state.stays()
        sampled_steps = random_state.replacements[:, 0].copy()
        sampled = np.zeros((len(texts), self.walks, self.samples), np.uint8)
        steps_taken = np.zeros((len(texts), self.walks), np.int64)
        for batch_start in range(0, lengths.max(initial=0), _CHAR_BATCH_SIZE):
            active = np.flatnonzero(lengths > batch_start)
            positions = batch_start + np.arange(_CHAR_BATCH_SIZE)[:, None]
            chars = symbols[starts[active] + np.minimum(positions, lengths[active])]
            # Compute the step at which each walk leaves each character. uint16 overflow wraps around the coin array.
            start_steps = steps_taken[active]
            exit_steps = random_state.phases.take(chars, axis=0)
            current_steps = entry_steps = start_steps.astype(np.uint16)
            for phase in exit_steps:
                current_steps = np.add(
                    current_steps, dwell_steps.take(phase + current_steps), out=phase
                )
            exit_steps -= entry_steps
            last_positions = (
                np.minimum(lengths[active] - batch_start, _CHAR_BATCH_SIZE) - 1
            )
            steps_taken[active] = end_steps = (
                start_steps + exit_steps[last_positions, np.arange(len(active))]
            )

            replacement_slice = slice(
                *sampled_steps.searchsorted([start_steps.min(), end_steps.max()])
            )
            for step, walk, sample, salt, next_step in random_state.replacements[
                replacement_slice
            ].tolist():
                selected = np.flatnonzero(
                    (start_steps[:, walk] <= step) & (step < end_steps[:, walk])
                )
                # Skip texts longer than next_step: a walk is at least as long as its text, so it would overwrite this sample.
                if len(selected := selected[lengths[active[selected]] <= next_step]):
                    char_indices = _searchsorted_columns(
                        exit_steps[:, :, walk],
                        selected,
                        step - start_steps[selected, walk],
                    )
                    sampled[active[selected], walk, sample] = (
                        chars[char_indices, selected] ^ salt
                    )
        return sampled
