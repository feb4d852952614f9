"""The change-file merge, exposed as a query over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from rosterlake.sources.raw import RawTables
from rosterlake.sources.store import TableStore
