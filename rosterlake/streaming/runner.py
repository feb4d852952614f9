"""Helpers for streaming a raw table and writing its micro-batches to a store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rosterlake.incremental.state import add_to_totals, replace_totals
from rosterlake.operators.execution import scratch_scope
from rosterlake.operators.relational import add_totals
from rosterlake.sources.layouts import Partitioning
from rosterlake.sources.raw import get_parquet_path
from rosterlake.sources.schemas import RAW_SCHEMAS
from rosterlake.sources.store import TableStore, Transaction

# Maximum files per micro-batch, so that progress through a backlog is checkpointed incrementally.
FILES_PER_BATCH = 1000

# By default Spark ignores files over a week older than the newest one, which would skip restored files.
_UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a raw table's existing and new Parquet files using its declared schema."""
    # The file source requires a directory or a glob, but a table may be a single file.
    pattern = get_parquet_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(pattern)


def _build_batch_writer(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", f"{store.root}/_progress/{name}"
    )


def build_transactional_writer(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    batch_fn: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that processes each micro-batch in a transaction and checkpoints under the store root."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as txn:
            batch_fn(txn, batch_df)

    return _build_batch_writer(stream_df, store, name, process_batch)


def build_totals_writer(
    deltas: DataFrame,
    store: TableStore,
    name: str,
    keys: Sequence[str],
    partitioning: Partitioning | None = None,
) -> DataStreamWriter:
    """Build a writer that adds the ``deltas`` from a stateful stream to the aggregate table ``name``.

    Addition is not idempotent, so the batch ID is committed with the table and replayed batches are skipped.
    Batch 0 overwrites the table, because the stream's state also starts empty.
    """
    batch_id_key = f"{name}__batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and store.current().notes.get(batch_id_key) == batch_id:
            # Spark commits a batch's state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.transaction() as txn:
            txn.notes[batch_id_key] = batch_id
            if batch_id:
                add_to_totals(txn, name, keys, add_totals([batch_df], [], keys))
            else:
                replace_totals(txn, name, keys, batch_df, partitioning)

    return _build_batch_writer(deltas, store, name, process_batch).outputMode("update")


def drain(writer: DataStreamWriter) -> None:
    """Process all input available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
