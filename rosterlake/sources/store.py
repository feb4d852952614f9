"""Atomic publishing of a job's output tables.

A table is plain Parquet, stored in a single directory or one directory per partition. Overwriting in place
exposes partial writes to readers and loses data if the job fails. Each write therefore goes to a new
directory, ``<root>/<table>/version=<id>``, and a job commits by adding a small manifest under
``<root>/_commits`` that lists the current directories. Until then readers see the previous snapshot, so a
failed job has no visible effect. This module never deletes data: ``TableStore.unused_folders`` lists the
paths a retention job can remove. A store supports only one writer at a time.

For keyed tables, the manifest tracks individual files instead. Tables registered in the Spark catalog are
pointed at their current locations after every commit.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.filesystem import FileSystem
from rosterlake.operators.execution import map_concurrently, create_scratch_dir
from rosterlake.sources import catalog_tables
from rosterlake.sources.catalog_tables import ExternalTable
from rosterlake.sources.layouts import (
    NULL_PARTITION,
    Bucketing,
    Partitioning,
    codec,
    write_for_lookups,
)

_VERSION_PATTERN = "version=" + "[0-9]" * 8 + "-" + "[0-9a-f]" * 8
# Sentinel partition value for unpartitioned tables.
_UNPARTITIONED_KEY = ""


class StoreSnapshot:
    """A snapshot of a store's tables at one commit. Partitions are identified by their string value."""

    def __init__(self, store: "TableStore", manifest: dict) -> None:
        self.store = store
        self.manifest = manifest
        # Version directories are immutable, so reuse scans to avoid listing their files again.
        self._opened: dict[tuple, DataFrame] = {}

    @property
    def notes(self) -> dict:
        """Job metadata committed with the tables, such as the months they cover."""
        return self.manifest["notes"]

    @property
    def catalog_names(self) -> dict[str, str]:
        """The Spark catalog name (``<namespace>.<table>``) of each published table."""
        return self.notes.get("catalog_names", {})

    def __iter__(self) -> Iterator[str]:
        return iter(self.manifest["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def version(self, name: str) -> str | None:
        """Return the table's version, which changes on every write, or None if the table does not exist."""
        return self._entry(name)["version"] if name in self else None

    def partitioning(self, name: str) -> Partitioning | None:
        """Return the partition spec from the table's last full overwrite."""
        spec = self._entry(name)["partitioning"]
        return spec and Partitioning(*spec)

    def bucketing(self, name: str) -> Bucketing | None:
        """Return the bucket spec that readers can rely on, if any."""
        spec = self._entry(name).get("bucketing")
        return spec and Bucketing(*spec)

    def partitions_of(self, name: str, df: DataFrame) -> set[str] | None:
        """Return the table partitions that ``df`` maps to, or None if it lacks a partition source column."""
        partitioning = self.partitioning(name)
        if not partitioning:
            return {_UNPARTITIONED_KEY}
        if set(re.findall(r"\w+", partitioning.value)) & (
            set(self._schema(name).names) - set(df.columns)
        ):
            return None
        values_df = df.select(
            F.coalesce(F.expr(partitioning.value).cast("string"), F.lit(NULL_PARTITION))
        ).distinct()
        return {partition for (partition,) in values_df.collect()}

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the directory or file paths of a table or its given ``partitions``, for any Parquet reader."""
        return [
            path
            for value, path in self._paths(name)
            if partitions is None or value in partitions
        ]

    def files(self, name: str) -> dict[str, int]:
        """Return the row count of each data file, keyed by its path relative to the table directory."""
        entry = self._entry(name)
        return (
            entry["files"]
            if "files" in entry
            else self._count_by_file(name, self.read(name))
        )

    def file_of_row(self, name: str) -> Column:
        """Return a column with each scanned row's source file, as the relative path used by ``files``."""
        return F.substring_index(
            F.input_file_name(), "/", -3 if self.partitioning(name) else -2
        )

    def artifact(self, name: str) -> str:
        """Return the directory of a non-table artifact, such as a fitted model."""
        if name not in self.manifest["artifacts"]:
            raise LookupError(f"{self.store.root} holds no {name}")
        return f"{self.store.root}/{name}/{self.manifest['artifacts'][name]}"

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``partitions``. The result is always a plain scan."""
        return self._scan(name, self.folders(name, partitions))

    def read_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Read only the given ``files`` of a table."""
        return self._scan(
            name, [f"{self.store.root}/{name}/{file}" for file in sorted(files)]
        )

    def external(self, name: str) -> ExternalTable:
        """Return the external table definition for the Spark catalog."""
        self._require_whole_folders(name)
        root = self.store.files.qualified(self.store.root)
        schema = self._schema(name)
        table = ExternalTable(
            schema, f"{root}/{name}/{self.version(name)}", self.bucketing(name)
        )
        if not (partitioning := self.partitioning(name)):
            return table
        return table._replace(
            schema=partitioning.deal(self._scan(name, [])).schema,
            partition_column=partitioning.column,
            partitions={
                value: root + path.removeprefix(self.store.root)
                for value, path in self._paths(name)
            },
        )

    def check_columns(self, name: str, df: DataFrame) -> None:
        """Raise ValueError unless the column names and types of ``df`` match the table schema."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self._schema(name)
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{name} has the columns {expected_types}, but its new rows have {df.dtypes}"
            )

    def _require_whole_folders(self, name: str) -> None:
        if "files" in self._entry(name):
            raise ValueError(
                f"{name} is kept by key, so its partitions aren't whole folders"
            )

    def _paths(self, name: str) -> list[tuple[str, str]]:
        entry = self._entry(name)
        partitioning = self.partitioning(name)
        table_dir = f"{self.store.root}/{name}"
        if "files" in entry:
            partition_by_file = {
                file: dirname(file).partition("/")[2].partition("=")[2]
                for file in entry["files"]
            }
            return sorted(
                (value, f"{table_dir}/{file}")
                for file, value in partition_by_file.items()
            )
        return [
            (
                value,
                f"{table_dir}/{version}"
                + (f"/{partitioning.column}={value}" if partitioning else ""),
            )
            for value, version in sorted(entry["partitions"].items())
        ]

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        cache_key = (name, self.version(name), *paths)
        if cache_key not in self._opened:
            spark = self.store.spark
            schema = self._schema(name)
            if not paths:
                null_exprs = (
                    f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                    for field in schema
                )
                df = spark.range(0).selectExpr(*null_exprs)
            elif self.bucketing(name) and paths == self.folders(name):
                df = self.external(name).read(spark)
            else:
                df = (
                    spark.read.schema(schema)
                    .option("basePath", f"{self.store.root}/{name}")
                    .parquet(*paths)
                )
            self._opened[cache_key] = df.select(*schema.names)
        return self._opened[cache_key]

    def _count_by_file(self, name: str, scan_df: DataFrame) -> dict[str, int]:
        return dict(
            scan_df.select(self.file_of_row(name).alias("file"))
            .groupBy("file")
            .count()
            .collect()
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.store.root} holds no table {name}")
        return self.manifest["tables"][name]


class Transaction(StoreSnapshot):
    """A set of writes committed atomically. ``read`` sees uncommitted writes; the ``before`` snapshot does not."""

    def __init__(self, before: StoreSnapshot) -> None:
        super().__init__(before.store, deepcopy(before.manifest))
        self.before = before
        self._opened = before._opened
        self.manifest["commit"] += 1

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the written data."""
        self._write(name, df, partitioning, kept={})
        return self.read(name)

    def replace_partitions(
        self, name: str, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``. Other partitions keep their files."""
        self._require_whole_folders(name)
        self.check_columns(name, df)
        if partitions:
            current_versions = self._entry(name)["partitions"]
            retained = {
                value: version
                for value, version in current_versions.items()
                if value not in partitions
            }
            self._write(
                name,
                df.select(self._schema(name).names),
                self.partitioning(name),
                retained,
            )

    def replace_bucketed(
        self, name: str, df: DataFrame, bucketing: Bucketing
    ) -> DataFrame:
        """Like ``replace``, but bucketed. If a hot key skews a bucket, readers get plain, splittable files."""
        version = self._new_version()
        version_dir = self.store.files.qualified(f"{self.store.root}/{name}/{version}")
        catalog_tables.write_bucketed(df, version_dir, bucketing)
        bucket_spec = (
            list(bucketing)
            if bucketing.is_even(self.store.files.sizes(f"{version_dir}/part-*"))
            else None
        )
        self._describe(
            name,
            df,
            version,
            None,
            partitions={_UNPARTITIONED_KEY: version},
            bucketing=bucket_spec,
        )
        return self.read(name)

    def replace_keyed(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        """Like ``replace``, but laid out for lookups and updates by ``keys``."""
        self._describe(name, df, self._new_version(), partitioning, files={})
        self.swap_files(name, (), self.write_files(name, df, keys))
        return self.read(name)

    def write_files(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> dict[str, int]:
        """Stage ``df`` as new data files sorted by ``keys``. Use ``swap_files`` to add them to the table."""
        self.check_columns(name, df)
        version_dir = f"{self.store.root}/{name}/{self._new_version()}"
        write_for_lookups(
            df.select(self._schema(name).names),
            version_dir,
            keys,
            self.partitioning(name),
        )
        return self._count_by_file(name, self._scan(name, [version_dir]))

    def swap_files(
        self, name: str, removed: Collection[str], added: Mapping[str, int]
    ) -> None:
        """Remove and add data files in the table's manifest entry."""
        if removed or added:
            files = {
                file: count
                for file, count in self.files(name).items()
                if file not in removed
            } | dict(added)
            self._entry(name).update(
                files=files, version=self._new_version(), partitions={}, bucketing=None
            )

    def show_in_catalog(self, catalog_names: Mapping[str, str]) -> None:
        """Register tables in the Spark catalog as ``<namespace>.<table>`` for this and all later commits."""
        self.notes["catalog_names"] = dict(catalog_names)

    def new_artifact(self, name: str) -> str:
        """Return a new directory path for the caller to write to, which becomes ``artifact(name)`` on commit."""
        self.manifest["artifacts"][name] = self._new_version()
        return self.artifact(name)

    def _new_version(self) -> str:
        return f"version={self.manifest['commit']:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        kept: dict[str, str],
    ) -> None:
        version = self._new_version()
        version_dir = f"{self.store.root}/{name}/{version}"
        if partitioning:
            column = partitioning.column
            partitioning.write(df, version_dir)
            written = [
                part.removeprefix(f"{column}=")
                for part in self.store.files.names(f"{version_dir}/{column}=*")
            ]
        else:
            df.write.parquet(version_dir, compression=codec(self.store.spark))
            written = [_UNPARTITIONED_KEY]
        if conflicts := kept.keys() & written:
            raise ValueError(
                f"{name} got rows for the partitions {sorted(conflicts)}, which were to be kept"
            )
        self._describe(
            name,
            df,
            version,
            partitioning,
            partitions=kept | dict.fromkeys(written, version),
        )

    def _describe(
        self,
        name: str,
        df: DataFrame,
        version: str,
        partitioning: Partitioning | None,
        **layout,
    ) -> None:
        self.manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "version": version,
            "partitioning": partitioning and list(partitioning),
            **layout,
        }


class TableStore:
    """A store of named tables under ``root``, which defaults to an application-scoped scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_dir(spark)).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def current(self) -> StoreSnapshot:
        """Return the snapshot at the latest commit."""
        latest_manifest = self.files.last_name(f"{self.root}/_commits/*.json")
        if latest_manifest is None:
            return StoreSnapshot(
                self, {"commit": 0, "tables": {}, "artifacts": {}, "notes": {}}
            )
        return StoreSnapshot(
            self,
            json.loads(self.files.read_text(f"{self.root}/_commits/{latest_manifest}")),
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.current().read(name)

    def publish(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return a scan of the written data."""
        with self.transaction() as txn:
            return txn.replace(name, df, partitioning)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically unless the block raises."""
        txn = Transaction(self.current())
        yield txn
        manifest_path = f"{self.root}/_commits/{txn.manifest['commit']:08d}.json"
        self.files.create_text(manifest_path, json.dumps(txn.manifest))
        self.update_catalog(txn)

    def update_catalog(self, snapshot: StoreSnapshot) -> None:
        """Point catalog entries at their locations in ``snapshot``, leaving up-to-date entries unchanged."""
        spark = self.spark
        names = {
            name: alias
            for name, alias in snapshot.catalog_names.items()
            if name in snapshot
        }
        for namespace in {alias.rpartition(".")[0] for alias in names.values()}:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        map_concurrently(
            spark,
            lambda name: catalog_tables.show(
                spark, names[name], snapshot.external(name)
            ),
            names,
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories and files: superseded versions and orphans from failed jobs.

        Uncommitted writes are also unreferenced, so call this only when no job is running.
        """
        snapshot = self.current()
        referenced = {path for name in snapshot for path in snapshot.folders(name)}
        referenced |= {
            snapshot.artifact(name) for name in snapshot.manifest["artifacts"]
        }
        ancestor_dirs = {
            ancestor
            for path in referenced
            for ancestor in (dirname(path), dirname(dirname(path)))
        }

        def find_unreferenced(directory: str, pattern: str) -> Iterator[str]:
            for path in (
                f"{directory}/{name}"
                for name in self.files.names(f"{directory}/{pattern}")
            ):
                if path not in referenced:
                    yield from (
                        find_unreferenced(path, "[!_.]*")
                        if path in ancestor_dirs
                        else [path]
                    )

        names = self.files.names(f"{self.root}/[!_]*")
        return [
            path
            for name in names
            for path in find_unreferenced(f"{self.root}/{name}", _VERSION_PATTERN)
        ]
