"""Corpus-wide co-occurrence counts between two tokenizers' ids, and per-document scores based on them.

Two tokens are linked if they are in the same ``token_alignment`` group. Each task computes partial document
frequencies for its id pairs with Arrow joins and aggregations, and Spark sums the partial counts.

A few pairs account for most links and would be hot keys when joining the counts back to the documents. To
avoid skew, a bounded number of the most frequent pairs is broadcast, and only the remaining links are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import flatten_bytes, reduce_segments, iter_slices_by_bytes
from rosterlake.llm.token_alignment import ALIGNMENT_COLUMNS, Groups
from rosterlake.operators.execution import materialize, session_settings
from rosterlake.operators.relational import skewed_join

_ID_BITS = 32
# Alignment quadruples the size of a text, so Spark's default batches would take hundreds of megabytes.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "9m",
    "spark.sql.parquet.columnarReaderBatchSize": 128,
}
_METRICS_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _iter_link_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Groups, pa.Table]]:
    """Yield slices of aligned texts with their groups and links, packing each link's ids into one ``pair`` key."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["ids_a"]):
            groups = Groups.of(batch[row_slice])
            links = groups.links()
            id_a, id_b = (
                links[name].to_numpy().astype(np.int64) for name in ("id_a", "id_b")
            )
            yield batch[row_slice], groups, links.select(
                ["kind", "times"]
            ).append_column("pair", [id_a << _ID_BITS | id_b])


def _join_links_to_texts(groups: Groups, links: pa.Table) -> pa.Table:
    """Join ``links`` to each ``text`` containing their group ``kind``, with its occurrence count in ``count_all``."""
    has_links = np.zeros(len(groups.a), bool)
    has_links[links["kind"].to_numpy()] = True
    text_indices = np.repeat(
        np.arange(len(groups.bounds) - 1, dtype=np.int32), np.diff(groups.bounds)
    )
    occurrences = pa.table({"text": text_indices, "kind": groups.kinds}).filter(
        pa.array(has_links[groups.kinds])
    )
    kind_counts = occurrences.group_by(["text", "kind"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return kind_counts.join(links, "kind", join_type="inner", use_threads=False)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, groups, links in _iter_link_batches(batches):
        text_pairs = _join_links_to_texts(groups, links.drop_columns("times")).group_by(
            ["text", "pair"], use_threads=False
        )
        counts = (
            text_pairs.aggregate([])
            .group_by("pair", use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.select(["pair", "count_all"]).rename_columns(
            ["pair", "documents"]
        ).to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each (``id_a``, ``id_b``) pair, and materialize the result.

    ``is_best`` marks the pairs with the highest count for their ``id_a``, including ties. Every row counts
    as a document, including duplicates. Other columns are ignored, and empty input produces empty output.
    """
    # Each window partition is bounded by the size of the other vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("id_a"))
    counts = (
        aligned.select(ALIGNMENT_COLUMNS)
        .mapInArrow(_compute_partial_counts, "pair long, documents long")
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(
            *alias_columns(
                id_a=f"shiftright(pair, {_ID_BITS})", id_b=f"pair & {2**_ID_BITS - 1}"
            ),
            "documents",
        )
        .withColumn("is_best", F.col("documents") == max_documents)
    )
    with session_settings(aligned.sparkSession, _SMALL_BATCH_CONF):
        return materialize(counts)


def _find_broadcast_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return a power-of-two document frequency threshold that at most ``max_pairs`` pairs meet."""
    histogram = sorted(
        counts.groupBy(F.length(F.bin("documents"))).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(num_pairs for _, num_pairs in histogram)
    return next(
        (
            2**bit_length
            for (bit_length, _), num_pairs in zip(histogram, cumulative_counts)
            if num_pairs > max_pairs
        ),
        1,
    )


def _collect_unresolved_links(groups: Groups, links: pa.Table) -> pa.Array:
    """Collect the given ``links`` into a list of (``pair``, ``times``) structs for each text."""
    text_links = _join_links_to_texts(groups, links).sort_by("text")
    fields = [
        text_links["pair"].to_numpy(),
        text_links["times"].to_numpy() * text_links["count_all"].to_numpy(),
    ]
    offsets = np.searchsorted(
        text_links["text"].to_numpy(), np.arange(len(groups.bounds))
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.StructArray.from_arrays(fields, ["pair", "times"])
    )


def _score_batches(
    widespread: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hot_pairs, hot_doc_counts, hot_is_best = widespread.value
    for aligned, groups, links in _iter_link_batches(batches):
        kinds, pairs, link_counts = (
            links[name].to_numpy() for name in ("kind", "pair", "times")
        )
        indices = np.searchsorted(hot_pairs, pairs)
        is_hot = hot_pairs[indices] == pairs
        columns = {
            "doc_id": aligned["doc_id"],
            **{
                f"n_{side}": np.diff(flatten_bytes(aligned[f"closes_{side}"])[1])
                for side in "ab"
            },
            "n_groups": np.diff(groups.bounds),
        }
        is_best = is_hot * hot_is_best[indices]
        doc_counts = is_hot * hot_doc_counts[indices]
        for name, value in {
            "n_links": 1,
            "n_best": is_best,
            "count_sum": doc_counts,
        }.items():
            totals_by_kind = np.zeros(len(groups.a), np.int64)
            np.add.at(totals_by_kind, kinds, link_counts * value)
            columns[name] = reduce_segments(
                np.add, totals_by_kind[groups.kinds], groups.bounds
            )
        columns |= {
            "groups_sha256": groups.digests(),
            "rare": _collect_unresolved_links(groups, links.filter(pa.array(~is_hot))),
        }
        yield pa.record_batch(columns)


def score_links(
    aligned: DataFrame, counts: DataFrame, *, broadcast_pairs: int = 2**20
) -> DataFrame:
    """Return each row's ``doc_id``, alignment sizes, and link scores based on ``counts``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` counts groups, and ``n_links`` counts token pairs that share
    a group. ``n_best`` counts the links marked ``is_best``, and ``count_sum`` sums the document frequencies of
    all links; pairs missing from ``counts`` contribute zero. ``groups_sha256`` is a digest of the grouped ids.
    ``counts`` may come from another corpus. ``broadcast_pairs`` does not affect the results.

    Rows without tokens get zeros and an empty digest. Duplicate rows are preserved, and ``doc_id`` may be
    null. Other columns are ignored, and empty input produces empty output.
    """
    counts = counts.selectExpr(
        f"shiftleft(id_a, {_ID_BITS}) | id_b AS pair",
        "documents",
        "bigint(is_best) AS best",
    )
    is_hot = F.col("documents") >= _find_broadcast_threshold(counts, broadcast_pairs)
    hot_counts = counts.filter(is_hot).toArrow().sort_by("pair")
    # Append a sentinel larger than any pair so that binary search always returns a valid index.
    lookup_arrays = [
        np.append(column.to_numpy(), np.iinfo(np.int64).max)
        for column in hot_counts.columns
    ]
    scored = aligned.select("doc_id", *ALIGNMENT_COLUMNS).mapInArrow(
        partial(
            _score_batches, aligned.sparkSession.sparkContext.broadcast(lookup_arrays)
        ),
        f"doc_id {aligned.select('doc_id').dtypes[0][1]}, {_METRICS_SCHEMA}, rare array<struct<pair long, times long>>",
    )
    with session_settings(aligned.sparkSession, _SMALL_BATCH_CONF):
        scored = materialize(
            scored.withColumn("number", F.monotonically_increasing_id())
        )
    rare_scores = (
        skewed_join(
            scored.select("number", F.inline("rare")),
            counts.filter(~is_hot),
            "pair",
            "inner",
        )
        .groupBy("number")
        .agg(
            *alias_columns(
                more_n_best="sum(times * best)", more_count_sum="sum(times * documents)"
            )
        )
    )
    totals = {
        name: F.expr(f"{name} + coalesce(more_{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return (
        scored.join(rare_scores, "number", "left")
        .withColumns(totals)
        .select(scored.drop("number", "rare").columns)
    )
