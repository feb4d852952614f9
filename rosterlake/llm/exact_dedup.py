"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled boundaries. Spark's external sort makes equal
texts adjacent within a range, and each text is compared in full with the previous one, so equality
never depends on a hash.

Range keys are short: a text prefix, a hash of the text, and a hash of the document id and input
partition id. The text hash spreads texts that share a prefix. The last hash acts as a salt, spreading
a large duplicate group over as many ranges as its size requires, even if its ids are identical or null.
The few runs of duplicates split by a boundary are merged afterwards, again by comparing full texts.
The implementation uses only native Spark expressions.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.ordering import constant_array, search_sorted
from rosterlake.operators.relational import null_safe_join

KeepStrategy = Literal["smallest", "largest"]

_PREFIX_BYTES = 24
_CHECKSUM_DIGITS = 16
# Ranges are hash-partitioned across tasks, so each task needs several for the load to be balanced.
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 8


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, uppercase, uppercase.lower())
    )


def _range_key(content: Column) -> Column:
    prefix = F.rpad(
        F.hex(F.substring(content.cast("binary"), 1, _PREFIX_BYTES)),
        2 * _PREFIX_BYTES,
        "0",
    )
    # Unlike a random salt, the input partition id stays the same when a task is retried.
    checksums = (F.xxhash64(content), F.xxhash64("doc_id", F.spark_partition_id()))
    return F.concat(
        prefix,
        *(F.lpad(F.hex(checksum), _CHECKSUM_DIGITS, "0") for checksum in checksums),
    )


def _sample_range_boundaries(docs: DataFrame, content: Column) -> list[str]:
    """Return evenly spaced keys from a sample that scales with the partition count, not the row count."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * _RANGES_PER_PARTITION * _SAMPLES_PER_RANGE
    sample = docs.sample(sample_size / max(docs.count(), sample_size), seed=0).select(
        _range_key(content)
    )
    return sorted(key for (key,) in sample.collect())[::_SAMPLES_PER_RANGE]


def _keep_order(keep: KeepStrategy) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )


def _sort_into_duplicate_runs(
    docs: DataFrame, normalise: Callable[[Column], Column], keep_order: list[Column]
) -> DataFrame:
    """Assign each ``row`` to a ``range`` and a ``run`` of equal texts; ``leads`` flags the run's first row.

    ``is_cut`` flags runs whose text matches a range boundary and may therefore continue in other ranges.
    """
    content = normalise(F.coalesce("text", F.lit("")))
    boundaries = _sample_range_boundaries(docs, content)
    text_key = F.substring("key", 1, 2 * _PREFIX_BYTES + _CHECKSUM_DIGITS)
    lower_bound, upper_bound = (
        F.get(constant_array(boundaries, "string"), F.col("range") - offset)
        for offset in (1, 0)
    )
    range_window = Window.partitionBy("range").orderBy("content", *keep_order)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        docs.select("doc_id", *alias_columns(row=F.struct("*"), content=content))
        .withColumn("key", _range_key(F.col("content")))
        .withColumn("range", search_sorted(F.col("key"), boundaries, "string"))
        .withColumn(
            "is_cut",
            (
                lower_bound.startswith(text_key) | upper_bound.startswith(text_key)
            ).eqNullSafe(True),
        )
        .withColumn(
            "leads", ~F.lag("content").over(range_window).eqNullSafe(F.col("content"))
        )
        .withColumn("run", F.count_if("leads").over(cumulative_window))
    )


def exact_copies(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after ``normalise``; ``keep_id`` is the id retained for
    the group. The digest covers the full normalised text, regardless of length. Null text is treated as
    empty. Exactly one row per group is ``kept``, even if rows are repeated, and a null id is retained
    only if the group has no non-null id. Other columns are ignored. Empty input yields empty output.
    """
    keep_order = _keep_order(keep)
    run_window = Window.partitionBy("range", "run")
    keep_agg = F.min if keep == "smallest" else F.max
    runs = (
        _sort_into_duplicate_runs(docs, normalise, [keep_order])
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("content", F.expr("CASE WHEN is_cut AND leads THEN content END"))
        .withColumns(
            {
                "keep_id": keep_agg("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
    )
    group_window = Window.partitionBy("content")
    group_columns = alias_columns(
        whole_keep_id=keep_agg("keep_id").over(group_window),
        whole_size=F.sum("group_size").over(group_window),
        leads_whole=F.row_number().over(group_window.orderBy(keep_order, "range")) == 1,
    )
    # Safe to broadcast: a range has two boundaries, and therefore at most two split runs.
    merged_runs = F.broadcast(
        runs.filter("content IS NOT NULL").select(
            "range", "run", "is_cut", *group_columns
        )
    )
    return (
        null_safe_join(runs, merged_runs, ["range", "run", "is_cut"], "left")
        .withColumn("keep_id", F.coalesce("whole_keep_id", "keep_id"))
        .select(
            "doc_id",
            "keep_id",
            *alias_columns(
                group_size="coalesce(whole_size, group_size)",
                kept="leads AND leads_whole IS NOT FALSE",
            ),
            "text_sha256",
        )
    )


def drop_exact_copies(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """Deduplicate in one shuffle, returning the rows ``exact_copies`` keeps with all columns unchanged.

    Ties between duplicates with the same id are broken by a hash of the full row.
    """
    keep_order = [_keep_order(keep), F.xxhash64(F.col("row").cast("string"))]
    first_rows = _sort_into_duplicate_runs(docs, normalise, keep_order).filter("leads")
    row_number = F.row_number().over(Window.partitionBy("content").orderBy(*keep_order))
    merged_runs = (
        first_rows.filter("is_cut").withColumn("place", row_number).filter("place = 1")
    )
    return (
        first_rows.filter("NOT is_cut")
        .select("row")
        .union(merged_runs.select("row"))
        .select("row.*")
    )
