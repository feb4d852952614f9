"""Corpus table access and production settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.raw import get_parquet_path

PACKING_OPTIONS = {"capacity": 2048, "end_id": 1}
NUM_SHARDS = 8
PHRASES_PER_LANGUAGE = 2000
DEDUP_KEEP_STRATEGY = "largest"
# Secret scanning treats each document as a separate repository, owned by its source.
OWNERSHIP_COLUMNS = {"owner": "source", "repository": "doc_id"}


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(get_parquet_path(data_dir, table))
