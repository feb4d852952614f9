"""Partitioning, bucketing and file layouts for stored tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS_SETTING = "spark.rosterlake.buckets"
FILE_ROWS_SETTING = "spark.rosterlake.stateFileRows"

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Thresholds above which a bucket is too large for one task; these match AQE's skewed partition defaults.
_SKEWED_BYTES = 256 * 2**20
_SKEWED_FACTOR = 5


class Partitioning(NamedTuple):
    """Partition spec with one ``<column>=<value>`` directory per date or integer from the SQL expression ``value``.

    If ``gathers`` is set, rows are rebalanced by partition value before writing. File count then depends on
    partition size rather than upstream task count: one file for a small partition, several for a large one.

    ``plain`` is a space-separated list of high-cardinality columns to write without dictionary encoding.
    """

    column: str
    value: str
    gathers: bool = False
    plain: str = ""

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` as partitioned Parquet under ``folder``."""
        options = {
            f"parquet.enable.dictionary#{name}": False for name in self.plain.split()
        }
        writer = self.deal(rows).write.options(**options)
        writer.parquet(
            folder, partitionBy=self.column, compression=codec(rows.sparkSession)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows`` and rebalance by it if ``gathers`` is set."""
        with_partition_df = rows.withColumn(self.column, F.expr(self.value))
        return (
            with_partition_df.hint("rebalance", self.column)
            if self.gathers
            else with_partition_df
        )


class Bucketing(NamedTuple):
    """Spec for hash bucketing and sorting by ``column``, so aggregations and joins on it need no shuffle."""

    column: str
    buckets: int

    def is_even(self, file_sizes: Mapping[str, int]) -> bool:
        """Return True if no bucket is too skewed for one task, given a mapping of file name to size in bytes."""
        bucket_sizes = Counter()
        for name, size in file_sizes.items():
            bucket_sizes[name.partition(".")[0].rpartition("_")[2]] += size
        return max(bucket_sizes.values(), default=0) <= max(
            _SKEWED_BYTES, _SKEWED_FACTOR * bucket_sizes.total() / self.buckets
        )


BY_MONTH = Partitioning("report_month", "report_month", gathers=True)
# Skips the rebalance, for data where each task already produces only a few months.
BY_MONTH_IN_PLACE = BY_MONTH._replace(gathers=False)


def partition_by_month(day: str) -> Partitioning:
    """Return a partition spec on the year and month of the ``day`` column, e.g. ``period=202403``, valid for any year."""
    return Partitioning("period", f"year({day}) * 100 + month({day})", gathers=True)


def codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, or Zstandard if none is explicitly set."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the row limit per file for keyed tables, which also bounds the rows rewritten when one key changes."""
    return int(spark.conf.get(FILE_ROWS_SETTING, "100000"))


def write_for_lookups(
    rows: DataFrame, folder: str, keys: Sequence[str], partitioning: Partitioning | None
) -> None:
    """Write size-limited Parquet files, each sorted by ``keys`` with a Bloom filter on the leading key column."""
    partition_columns = [partitioning.column] if partitioning else []
    options = {
        "compression": codec(rows.sparkSession),
        "maxRecordsPerFile": get_max_rows_per_file(rows.sparkSession),
        f"parquet.bloom.filter.enabled#{keys[0]}": True,
        # Lookups probe each filter with hundreds of keys. Keep the smallest of ten candidates that meets this FPP.
        f"parquet.bloom.filter.fpp#{keys[0]}": 0.0001,
        f"parquet.bloom.filter.candidates.number#{keys[0]}": 10,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    output_df = partitioning.deal(rows) if partitioning else rows
    output_df.sortWithinPartitions(*partition_columns, *keys).write.options(
        **options
    ).parquet(folder, partitionBy=partition_columns or None)
