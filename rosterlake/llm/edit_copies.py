"""Near-duplicate clustering by edit distance, using fingerprints, LSH banding and exact verification.

Texts whose ``edit_embedding`` fingerprints share a band are candidates, and an edge is added only after
their exact edit distance is verified. Buckets are never expanded into all pairs. Each member is first
compared with its bucket's representative, which resolves large groups of near duplicates. Members still
outside the bucket's largest component are then compared with the other members in bounded-size blocks,
each returning only edges that merge components. The result is the same as verifying every candidate pair.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import text_or_empty
from rosterlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    with_component,
    with_component_id,
)
from rosterlake.llm.edit_embedding import EditEmbedding, to_character_classes
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import latest_per_key, skewed_join

# Limits characters per block, so blocks of long texts hold fewer rows than the configured block size.
_MAX_BLOCK_CHARS = 2**23
_COLUMN_BATCH_SIZE = 2**7


class EditBudget(NamedTuple):
    """Edit distance threshold for near duplicates: a ``share`` of the longer text, with a minimum of ``least``."""

    share: float = 0.05
    least: int = 8

    def edits(self, length: int) -> int:
        """Return the maximum edits allowed for a pair whose longer text has ``length`` characters."""
        return max(self.least, int(self.share * length))

    def distance(self, left: str, right: str) -> int | None:
        """Return the Levenshtein distance, or None if it exceeds the pair's budget."""
        return bounded_edit_distance(
            left, right, self.edits(max(len(left), len(right)))
        )


def _strip_common_affixes(longer: str, shorter: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of both texts with their common prefix and suffix removed."""
    longer_codes, shorter_codes = (
        np.frombuffer(text.encode("utf-32-le"), "<u4") for text in (longer, shorter)
    )
    for _ in range(2):
        prefix_length = np.append(
            longer_codes[: len(shorter_codes)] != shorter_codes, True
        ).argmax()
        longer_codes = longer_codes[prefix_length:][::-1]
        shorter_codes = shorter_codes[prefix_length:][::-1]
    return longer_codes, shorter_codes


def _advance_myers_columns(
    row_chars: np.ndarray, column_chars: list[int], vp: int, vn: int
) -> tuple[int, int]:
    """Advance a distance matrix column over ``column_chars`` with Myers' bit-parallel algorithm (JACM 1999).

    A column is two bit vectors: ``vp`` and ``vn`` mark the rows whose vertical delta is +1 and -1 respectively.
    """
    distinct_chars = list(set(column_chars))
    row_mask = (1 << len(row_chars)) - 1
    packed = np.packbits(
        row_chars == np.array(distinct_chars, row_chars.dtype)[:, None],
        axis=1,
        bitorder="little",
    )
    match_masks = {
        char: int.from_bytes(bits.tobytes(), "little")
        for char, bits in zip(distinct_chars, packed)
    }
    for char in column_chars:
        xv = match_masks[char] | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
        vp = ((vp & d0) << 1 | (d0 | hp) ^ row_mask) & row_mask
        vn = hp & d0 & row_mask
    return vp, vn


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    row_mask = (1 << num_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def bounded_edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Only the diagonal band reachable within ``max_edits`` is computed. Distances never decrease along a
    diagonal, so the computation exits early once the diagonal ending in the final cell exceeds the limit.
    """
    distance = length_diff = abs(len(left) - len(right))
    if length_diff > max_edits:
        return None
    row_chars, column_chars = _strip_common_affixes(
        *sorted((left, right), key=len, reverse=True)
    )
    slack = (max_edits - length_diff) // 2
    top = bottom = distance_at_top = vp = vn = 0
    for start in range(0, len(column_chars), _COLUMN_BATCH_SIZE):
        stop = min(start + _COLUMN_BATCH_SIZE, len(column_chars))
        rows_dropped = max(start - slack, 0) - top
        rows_added = min(stop + length_diff + slack, len(row_chars)) - bottom
        distance_at_top += _sum_vertical_deltas(vp, vn, rows_dropped) + stop - start
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        top = top + rows_dropped
        bottom = bottom + rows_added
        vp, vn = _advance_myers_columns(
            row_chars[top:bottom],
            column_chars[start:stop].tolist(),
            vp >> rows_dropped,
            vn >> rows_dropped,
        )
        distance = distance_at_top + _sum_vertical_deltas(
            vp, vn, stop + length_diff - top
        )
        if distance > max_edits:
            return None
    return distance


def _candidate_edit_distance(
    left_col: str, right_col: str, is_candidate: Column, budget: EditBudget
) -> Column:
    """Return the edit distance between two text columns, or null for non-candidates and pairs over ``budget``."""

    def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts, right_texts)
        return pa.array(
            [
                budget.distance(a.as_py(), b.as_py()) if a.is_valid else None
                for a, b in pairs
            ],
            "int32",
        )

    return F.arrow_udf(compute_distances, "int")(
        *(F.when(is_candidate, text_or_empty(col)) for col in (left_col, right_col))
    )


def verify_candidates(
    pairs: DataFrame, prefix: str, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Add ``<prefix>_edits`` to ``EditEmbedding.compare`` output: each candidate's distance, if within ``budget``."""
    distance = _candidate_edit_distance(
        "text", f"{prefix}_text", F.col(f"{prefix}_is_candidate"), budget
    )
    return pairs.withColumn(f"{prefix}_edits", distance)


def _link_to_bucket_representatives(
    members: DataFrame, texts: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return an edge from each member to its bucket's representative (``parent``), if within ``budget``."""
    pairs = members.filter("node != parent").select("node", "parent").distinct()
    text_pairs = skewed_join(
        pairs.join(texts, "node"), texts.toDF("parent", "parent_text"), "parent"
    )
    distance = _candidate_edit_distance("text", "parent_text", F.lit(True), budget)
    return materialize(text_pairs.filter(distance.isNotNull()).select("node", "parent"))


def _find_block_edges(block: pa.Table, budget: EditBudget) -> pa.Table:
    """Compare each probe row (``asks``) with the block's target rows, skipping pairs that are already connected."""
    texts = block["text"].to_pylist()
    is_probe = block["asks"].to_numpy()
    sort_keys = block["turn"].to_numpy()
    components = block["component"].to_numpy().copy()
    earlier_buckets = np.array(block["earlier_buckets"].to_pylist())
    histograms = np.array(
        [np.bincount(to_character_classes(text), minlength=256) for text in texts],
        np.int32,
    )
    max_edits = np.array([budget.edits(len(text)) for text in texts])
    links = []
    for probe in np.flatnonzero(is_probe):
        # Compare each pair only in the first bucket it shares, and in only one direction.
        targets = np.flatnonzero(
            ~is_probe
            & (sort_keys > sort_keys[probe])
            & (earlier_buckets != earlier_buckets[probe]).all(axis=1)
        )
        # Prune by character histogram: an edit removes at most one character and adds at most one.
        count_diffs = histograms[targets] - histograms[probe]
        limits = np.maximum(max_edits[targets], max_edits[probe])
        for target in targets[
            np.abs(count_diffs).sum(axis=1) + np.abs(count_diffs.sum(axis=1))
            <= 2 * limits
        ]:
            probe_component = components[probe]
            target_component = components[target]
            if (
                probe_component != target_component
                and budget.distance(texts[probe], texts[target]) is not None
            ):
                links.append((probe_component, target_component))
                components[components == target_component] = probe_component
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


def _link_remaining_members(
    members: DataFrame, texts: DataFrame, budget: EditBudget, block_size: int
) -> DataFrame:
    """Find edges from members outside their bucket's largest ``component`` to any other member of the bucket."""
    num_blocks_template = f"int(ceil({{}} * greatest(1D / {block_size}, max(longest) / {_MAX_BLOCK_CHARS})))"
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(*alias_columns(size="count(*)", longest="max(length)"))
        .groupBy("bucket")
        .agg(
            *alias_columns(
                largest="max(struct(size, component)).component",
                asking_blocks=num_blocks_template.format("(sum(size) - max(size))"),
                answering_blocks=num_blocks_template.format("sum(size)"),
            )
        )
        .filter("asking_blocks > 0")
    )
    replicated = (
        skewed_join(members, bucket_stats, "bucket", "inner")
        .join(texts, "node")
        .withColumn("earlier_buckets", F.expr("slice(buckets, 1, band)"))
        .withColumn(
            "asks",
            F.expr(
                "explode(if(component = largest, array(false), array(false, true)))"
            ),
        )
        .withColumn(
            "own", F.expr("pmod(hash(node), if(asks, asking_blocks, answering_blocks))")
        )
        .withColumn(
            "facing",
            F.expr(
                "explode(sequence(0, if(asks, answering_blocks, asking_blocks) - 1))"
            ),
        )
        .withColumn(
            "meeting", F.expr("if(asks, array(own, facing), array(facing, own))")
        )
        .withColumn("turn", F.expr(f"if(component = largest, {2**63 - 1}, node)"))
        .select(
            "bucket", "meeting", "earlier_buckets", "component", "text", "asks", "turn"
        )
    )
    block_pairs = replicated.groupBy("bucket", "meeting")
    return materialize(
        block_pairs.applyInArrow(
            lambda block: _find_block_edges(block, budget), EDGE_SCHEMA
        )
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    *,
    budget: EditBudget = EditBudget(),
    embedding: EditEmbedding = EditEmbedding(),
    block_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its cluster.

    Two full texts are linked if they share a band and are within ``budget`` code point insertions, deletions
    and substitutions. Exact duplicates are always linked and count once per bucket. Null text is treated as
    empty. Duplicate rows are preserved, and null ids are ignored when taking the minimum. Other columns
    are ignored. Empty input produces empty output.
    """
    hashed = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    fingerprinted = materialize(
        embedding.with_fingerprint(hashed)
        .withColumn("length", F.length("text"))
        .drop("text")
    )
    nodes = materialize(
        fingerprinted.drop("doc_id")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = nodes.withColumn("buckets", embedding.bands("fingerprint"))
    banded = nodes.select(
        "node", "length", F.posexplode("buckets").alias("band", "bucket")
    )
    representatives = (
        banded.groupBy("bucket")
        .agg(*alias_columns(parent="min(node)", size="count(*)"))
        .filter("size > 1")
    )
    members = materialize(
        skewed_join(banded, representatives.drop("size"), "bucket", "inner")
    )

    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "digest", "node", "buckets"
    )
    distinct_texts = latest_per_key(hashed, ["digest"], ["doc_id"])
    texts = materialize(
        distinct_texts.join(candidates, "digest").select("node", "text", "buckets")
    )
    components = connected_components(
        _link_to_bucket_representatives(members, texts.drop("buckets"), budget)
    )
    remaining_links = _link_remaining_members(
        with_component(members, "node", components), texts, budget, block_size
    )
    components = connected_components(components.union(remaining_links))

    doc_nodes = skewed_join(fingerprinted, nodes.select("digest", "node"), "digest")
    return with_component_id(doc_nodes, "node", components).select(
        "doc_id", "fingerprint", "component_id"
    )
