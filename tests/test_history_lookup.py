"""Test that restating history for a subset of employees shuffles their stored snapshots only once."""

from rosterlake.history.versions import versions
from rosterlake.incremental import history_merge
from tests.builders import make_employee, make_raw_tables, values


def test_late_arriving_snapshot_restates_history_with_one_shuffle(
    spark, store, monkeypatch, capsys
):
    def merge(salaries: dict[str, int]) -> None:
        rows = [
            make_employee("a", report_date=day, salary=salary)
            for day, salary in salaries.items()
        ]
        history_merge.merge_snapshots(
            make_raw_tables(spark, raw_employees=rows)["raw_employees"], store
        )

    def build_and_explain_versions(snapshots_df):
        versions_df = versions(snapshots_df)
        versions_df.explain()
        return versions_df

    merge({"01/31/2025": 1, "03/31/2025": 1})
    monkeypatch.setattr(history_merge, "versions", build_and_explain_versions)
    merge({"02/28/2025": 2})
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert values(store.read(history_merge.TABLE), "version_no", "salary") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
