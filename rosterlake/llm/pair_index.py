"""Vectorized byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

from heapq import heappop, heappush

import numpy as np

from rosterlake.llm.batches import positions_within_segments

GAP = -1


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each symbol pair as an int64 key, which is negative if either symbol is ``GAP``."""
    return left.astype(np.int64) << 32 | right


class MergeRules:
    """A tokenizer's merge rules in rank order, as rows of (left ID, right ID, merged ID)."""

    def __init__(self, rules: np.ndarray) -> None:
        ranks = np.arange(len(rules))
        rank_by_token = np.full(rules.max(initial=0) + 1, -1)
        rank_by_token[rules[:, 2]] = ranks
        if (rank_by_token[rules[:, 2]] != ranks).any() or (
            rank_by_token[rules[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "each token must be made by one merge, ranked before all merges that use it"
            )
        keys = _encode_pair_keys(rules[:, 0], rules[:, 1])
        self._rules = rules
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def apply(self, symbols: np.ndarray) -> None:
        """Apply the merges to ``symbols`` in place. Each word must have a ``GAP`` before and after it.

        A merge writes the merged ID to the pair's first position and ``GAP`` to its second. A merged
        ID appears only in later rules, so each rule is applied once, to all of its occurrences together.
        """
        next_positions = np.arange(1, len(symbols) + 1)
        prev_positions = np.arange(-1, len(symbols) - 1)
        positions_by_rank: dict[int, np.ndarray] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            keys = _encode_pair_keys(
                symbols[positions], symbols[next_positions[positions]]
            )
            order = keys.argsort()
            keys, positions = keys[order], positions[order]
            key_indices = self._keys.searchsorted(keys)
            has_rule = self._keys[key_indices] == keys
            key_indices = key_indices[has_rule]
            positions = positions[has_rule]
            if len(key_indices):
                starts = [
                    0,
                    *((key_indices[1:] != key_indices[:-1]).nonzero()[0] + 1).tolist(),
                ]
                for rank, start, stop in zip(
                    self._ranks[key_indices[starts]].tolist(),
                    starts,
                    [*starts[1:], None],
                ):
                    positions_by_rank[rank] = positions[start:stop]
                    heappush(rank_heap, rank)

        index_pairs(np.flatnonzero(symbols != GAP))
        while rank_heap:
            rank = heappop(rank_heap)
            left, right, merged = self._rules[rank].tolist()
            positions = positions_by_rank.pop(rank)
            positions = positions[
                (symbols[positions] == left)
                & (symbols[next_positions[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_positions)
            right_positions = next_positions[positions]
            predecessors = prev_positions[positions]
            successors = next_positions[right_positions]
            symbols[positions], symbols[right_positions] = merged, GAP
            next_positions[positions], prev_positions[successors] = (
                successors,
                positions,
            )
            index_pairs(np.concatenate([predecessors, positions]))


def _drop_overlapping_pairs(
    positions: np.ndarray, next_positions: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each run of a repeated symbol, starting from the left."""
    run_starts = np.flatnonzero(
        np.append(True, next_positions[positions[:-1]] != positions[1:])
    )
    return positions[
        positions_within_segments(np.diff(run_starts, append=len(positions))) % 2 == 0
    ]
