"""Access to raw input tables and the warehouse's registry of source locations."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.execution import map_concurrently
from rosterlake.sources.layouts import BUCKETS_SETTING, Bucketing
from rosterlake.sources.schemas import RAW_SCHEMAS, validate_schema
from rosterlake.sources.store import StoreSnapshot, TableStore, Transaction

# Warehouse metadata key mapping each source to its Parquet path, or to null if it is stored in the warehouse.
_SOURCES_KEY = "sources"

# Employee key column for each source that jobs group and join by employee.
EMPLOYEE_KEY_COLUMNS = {
    "raw_employees": "work_email",
    "raw_performance": "reviewee_email",
    "raw_job_history": "employee_id",
}


def get_parquet_path(folder: str, table: str) -> str:
    """Return the path of a raw table under ``folder``, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _read_parquet(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def get_registered_sources(tables: StoreSnapshot) -> dict[str, str | None]:
    """Return the mapping of registered sources to paths, with None for sources stored in the warehouse."""
    return tables.notes.setdefault(_SOURCES_KEY, {})


def store_source_table(tables: Transaction, table: str, df: DataFrame) -> DataFrame:
    """Write a raw table to the warehouse, register that copy as the source, and return it as stored.

    Employee-keyed tables share the same bucketing, so the shuffle by employee happens once instead of in every job.
    The warehouse keeps its initial bucket count unless explicitly overridden. The default is the configured
    number of shuffle partitions or, if unset, the default parallelism.
    """
    get_registered_sources(tables)[table] = None
    if table not in EMPLOYEE_KEY_COLUMNS:
        return tables.replace(table, df)
    spark = tables.store.spark
    default_buckets = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    tables.notes["buckets"] = num_buckets = int(
        spark.conf.get(BUCKETS_SETTING, None)
        or tables.notes.get("buckets", default_buckets)
    )
    return tables.replace_bucketed(
        table, df, Bucketing(EMPLOYEE_KEY_COLUMNS[table], num_buckets)
    )


class RawTables:
    """Lazily loaded raw tables, accessed by name.

    ``locations`` holds the paths of tables that are read unfiltered and unmodified. ``bucketed`` lists
    the tables known to be bucketed by employee.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        locations: Mapping[str, str] | None = None,
        bucketed: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.locations = dict(locations or {})
        self.bucketed = frozenset(bucketed)
        self._read = read

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, check: Iterable[str] = ()
    ) -> "RawTables":
        """Read tables from ``<folder>/<name>.parquet`` using their declared schemas.

        Tables listed in ``check`` have their schemas validated first, since Spark would
        silently read a missing column as null.
        """
        paths = {table: get_parquet_path(folder, table) for table in RAW_SCHEMAS}
        map_concurrently(
            spark,
            lambda table: validate_schema(table, spark.read.parquet(paths[table])),
            check,
        )
        return cls(
            spark, lambda table: _read_parquet(spark, table, paths[table]), paths
        )

    @classmethod
    def from_store(
        cls, store: TableStore, external_sources: "RawTables | None" = None
    ) -> "RawTables":
        """Read sources from the warehouse's current snapshot.

        Tables stored in the warehouse take precedence. Others are read from ``external_sources`` if
        provided, otherwise from their last registered paths.
        """
        tables = store.current()
        paths = get_registered_sources(tables)
        internal_paths = {
            table: f"{store.root}/{table}"
            for table, path in paths.items()
            if path is None
        }

        def read(table: str) -> DataFrame:
            if table in internal_paths:
                return tables.read(table)
            if external_sources:
                return external_sources[table]
            if table not in paths:
                raise LookupError(f"{store.root} knows no source {table}")
            return _read_parquet(store.spark, table, paths[table])

        return cls(
            store.spark,
            read,
            (external_sources.locations if external_sources else paths)
            | internal_paths,
            filter(tables.bucketing, internal_paths),
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def replacing(self, table: str, df: DataFrame) -> "RawTables":
        """Return a copy with ``table`` replaced by ``df``."""
        other_locations = {
            name: location for name, location in self.locations.items() if name != table
        }
        return RawTables(
            self.spark,
            lambda name: df if name == table else self[name],
            other_locations,
            self.bucketed - {table},
        )

    def loaded(
        self, since: date | None = None, before: date | None = None
    ) -> "RawTables":
        """Return a copy filtered to ``since <= loaded_at < before``. Tables without ``loaded_at`` are not filtered."""

        def read(table: str) -> DataFrame:
            df = self[table]
            for comparison, bound in ((">=", since), ("<", before)):
                if bound and "loaded_at" in RAW_SCHEMAS[table].names:
                    df = df.filter(f"loaded_at {comparison} TIMESTAMP_NTZ '{bound}'")
            return df

        return RawTables(self.spark, read, bucketed=self.bucketed)

    def record_in(
        self, tables: Transaction, required_tables: Iterable[str] = ()
    ) -> "RawTables":
        """Register these tables as the warehouse's sources and return them as the warehouse will read them.

        A table in ``required_tables`` is copied into the warehouse if it has no location or is published to the catalog.
        """
        spark = self.spark
        root = tables.store.root
        paths = get_registered_sources(tables)
        for table, location in self.locations.items():
            paths[table] = (
                None
                if location == f"{root}/{table}"
                else tables.store.files.qualified(location)
            )
        published_tables = tables.catalog_names
        tables_to_copy = [
            table
            for table in required_tables
            if table not in self.locations
            or (table in published_tables and paths[table])
        ]
        map_concurrently(
            spark,
            lambda table: store_source_table(tables, table, self[table]),
            tables_to_copy,
        )
        locations = self.locations | {
            table: f"{root}/{table}" for table in tables_to_copy
        }
        bucketed = self.bucketed.union(filter(tables.bucketing, tables_to_copy))
        return RawTables(
            spark,
            lambda name: tables.read(name) if name in tables_to_copy else self[name],
            locations,
            bucketed,
        )
