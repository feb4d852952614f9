"""Test the live tables with out-of-order files, crashes and restarts."""

from contextlib import contextmanager
from datetime import date, datetime
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rosterlake.operators.execution import map_concurrently
from rosterlake.sources.store import TableStore
from rosterlake.streaming import live_tables
from rosterlake.streaming.runner import drain
from tests.builders import LOADED_AT, make_arrow_table, values

REFERENCE_SQL_NAMES = {
    live_tables.CURRENT_EMPLOYEES: "stream_employee_upsert",
    live_tables.ATTRITION_TREND: "stream_attrition_trend",
    live_tables.THEME_SCORES: "stream_survey_scores",
    live_tables.CANDIDATE_FUNNEL: "stream_candidate_funnel",
    live_tables.JOB_CHANGE_COUNTS: "stream_job_change_counts",
}


class CrashingStore(TableStore):
    """Simulate a crash after a micro-batch commits its tables but before its progress is checkpointed."""

    is_armed = False

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        if self.is_armed:
            raise ConnectionError("lost after the commit")


def _deliver_and_drain(store: TableStore, table_name: str, rows: list[dict]) -> None:
    landing_dir = Path(store.root).with_suffix(".inbox")
    source = live_tables.SOURCES[table_name]
    (source_dir := landing_dir / f"{source}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(source, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    drain(live_tables.build_live_table_writer(table_name, str(landing_dir), store))


def _ingest_job_events(store: TableStore, *events: dict) -> None:
    """Write a file of synthetic job events and process all available stream input."""
    defaults = {
        "effective_date": "1/15/2026",
        "change_type": "Hire",
        "loaded_at": LOADED_AT,
    }
    _deliver_and_drain(
        store, live_tables.JOB_CHANGE_COUNTS, [defaults | event for event in events]
    )


def test_resent_responses_are_deduplicated_without_rewriting_state_files(store):
    def ingest_responses(user_ids: range, score: int, day: int) -> dict[str, int]:
        # The survey responses are synthetic.
        common_fields = {
            "ees_cycle": "2025 H1",
            "ees_question": "Why?",
            "response_likert": score,
        }
        rows = [
            common_fields
            | {"anonymized_user_id": str(user_id), "loaded_at": datetime(2025, 5, day)}
            for user_id in user_ids
        ]
        _deliver_and_drain(store, live_tables.THEME_SCORES, rows)
        return store.current().files(f"{live_tables.THEME_SCORES}__answers")

    initial_files = ingest_responses(range(10_000), score=1, day=1)
    ingest_responses(range(0, 10_000, 100), score=5, day=2)
    final_files = ingest_responses(range(0, 10_000, 1000), score=2, day=3)
    assert (
        initial_files.items() <= final_files.items()
        and sum(final_files.values()) == 10_110
    )
    scores = values(
        store.read(live_tables.THEME_SCORES),
        "response_count",
        "theme_avg_score",
        "favorable_pct",
    )
    assert scores == [pytest.approx((10_000, 1.037, 0.009))]


def test_out_of_order_on_time_duplicate_decrements_late_count_once_in_both_state_stores(
    spark, tmp_path
):
    def check_provider(provider: str) -> None:
        session = spark.newSession()
        provider_class = f"org.apache.spark.sql.execution.streaming.state.{provider}StateStoreProvider"
        session.conf.set("spark.sql.streaming.stateStore.providerClass", provider_class)
        session.conf.set("spark.sql.shuffle.partitions", 2)
        store = TableStore(session, str(tmp_path / provider))
        late, on_time = (
            {"employee_id": "ann", "loaded_at": datetime(2026, 2, day, 23)}
            for day in (15, 14)
        )
        for events, counts in [
            ([late], (1, 1)),
            ([on_time, late], (1, 0)),
            ([on_time, {"employee_id": "bob"}], (2, 1)),
        ]:
            _ingest_job_events(store, *events)
            assert values(store.read(live_tables.JOB_CHANGE_COUNTS)) == [
                (date(2026, 1, 1), "Hire", None, *counts)
            ]

    map_concurrently(spark, check_provider, ["HDFSBacked", "RocksDB"])


def test_small_batch_write_size_is_independent_of_history_size(spark, tmp_path):
    def measure_bytes_written(history_size: int) -> int:
        root = tmp_path / str(history_size)
        store = TableStore(spark, str(root))
        events = [
            {"employee_id": md5(str(n).encode()).hexdigest()}
            for n in range(-50, history_size)
        ]
        _ingest_job_events(store, *events[50:])
        existing_paths = set(root.rglob("*"))
        _ingest_job_events(store, *events[:50])
        assert values(store.read(live_tables.JOB_CHANGE_COUNTS), "event_count") == [
            (history_size + 50,)
        ]
        # Exclude state snapshots, which Spark uploads periodically in the background, independently of any batch.
        new_paths = [
            path
            for path in set(root.rglob("*")) - existing_paths
            if path.suffix not in (".sst", ".zip")
        ]
        return sum(path.stat().st_size for path in new_paths if path.is_file())

    short_history_bytes, long_history_bytes = map_concurrently(
        spark, measure_bytes_written, [100, 100_000]
    )
    assert long_history_bytes < 1.2 * short_history_bytes
