"""Register stored tables in the Spark catalog so jobs can read them by name and the planner can use their bucketing.

Every entry is an external table over store directories, so creating or dropping one leaves the data files untouched.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.sources.layouts import NULL_PARTITION, Bucketing, codec

# Table property that marks a catalog entry as owned by this library and records its published version.
VERSION_PROPERTY = "rosterlake.version"
_SHAPE_PROPERTY = "rosterlake.shape"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ExternalTable(NamedTuple):
    """An external Parquet table located at ``folder``, or at ``partitions`` if it has a ``partition_column``."""

    schema: StructType
    folder: str
    bucketing: Bucketing | None = None
    partition_column: str | None = None
    partitions: Mapping[str, str] | None = None

    @property
    def shape(self) -> str:
        """A hash of the table's schema, bucketing and partition column, excluding its location."""
        return sha256(
            f"{self.schema.simpleString()} {self.bucketing} {self.partition_column}".encode()
        ).hexdigest()

    def create(self, spark: SparkSession, name: str) -> None:
        """Register the table in the catalog as ``name``, which must not already exist."""
        properties = f"'{VERSION_PROPERTY}' = {quote_sql_string(self.folder)}, '{_SHAPE_PROPERTY}' = '{self.shape}'"
        clauses = [
            f"LOCATION {quote_sql_string(self.folder)}",
            f"TBLPROPERTIES ({properties})",
        ]
        if self.partition_column:
            clauses.append(f"PARTITIONED BY ({self.partition_column})")
        if self.bucketing:
            column, num_buckets = self.bucketing
            clauses.append(
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
            )
        spark.sql(
            f"CREATE TABLE {name} ({self.schema.toNullable().toDDL()}) USING parquet {' '.join(clauses)}"
        )
        if self.partitions:
            partition_clauses = (
                f"PARTITION ({self.partition_column} = {'NULL' if value == NULL_PARTITION else quote_sql_string(value)})"
                f" LOCATION {quote_sql_string(folder)}"
                for value, folder in self.partitions.items()
            )
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through a temporary catalog entry so the planner can use its bucketing."""
        with _temporary_table_name(spark) as name:
            self.create(spark, name)
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketed reads and writes require a named table."""
    name = f"rosterlake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(df: DataFrame, folder: str, bucketing: Bucketing) -> None:
    """Write ``df`` to a new ``folder`` with one file per bucket, or several for a large bucket."""
    column, num_buckets = bucketing
    rebalanced_df = df.withColumn(
        "_bucket", F.pmod(F.hash(column), F.lit(num_buckets))
    ).hint("rebalance", "_bucket")
    with _temporary_table_name(df.sparkSession) as name:
        writer = (
            rebalanced_df.drop("_bucket")
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(
            name, "parquet", path=folder, compression=codec(df.sparkSession)
        )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if VERSION_PROPERTY not in properties:
        raise FileExistsError(
            f"{name} is in the catalog, but wasn't published from a warehouse"
        )
    return properties


def get_published_version(spark: SparkSession, name: str) -> str | None:
    """Return a table or view's published version, or None if it is absent. Raise if this library does not own it."""
    return _get_table_properties(spark, name).get(VERSION_PROPERTY)


def show(spark: SparkSession, name: str, table: ExternalTable) -> None:
    """Publish ``table`` to the catalog as ``name`` (``<namespace>.<table>``), unless it is already up to date.

    An unpartitioned table with unchanged schema and bucketing has its location updated in place, so the name
    always resolves. Otherwise the entry is built under a staging name and then renamed, so readers never see a
    mix of old and new partitions. If interrupted, the next call recreates the staging table.
    """
    properties = _get_table_properties(spark, name)
    if properties.get(VERSION_PROPERTY) == table.folder:
        return
    if properties.get(_SHAPE_PROPERTY) == table.shape and not table.partition_column:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(table.folder)}")
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = {quote_sql_string(table.folder)})"
        )
        return
    staging_name = f"{name}__draft"
    if get_published_version(spark, staging_name):
        spark.sql(f"DROP TABLE {staging_name}")
    table.create(spark, staging_name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
