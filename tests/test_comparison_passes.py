"""Test that large builds are compared in multiple passes of a few months each."""

from rosterlake.quality import builds
from rosterlake.sources.store import TableStore
from tests.builders import values


def test_multi_pass_comparison_matches_single_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(builds, "COMPARED_MARTS", {"mart": ["team"]})
    published, candidate, single_pass, multi_pass = (
        TableStore(spark, str(tmp_path / name)) for name in "abcd"
    )
    key_exprs = (
        "add_months(DATE '2024-01-01', int(nullif(id % 6, 0))) AS report_month",
        "string(nullif(id, 7)) AS team",
    )
    published.publish("mart", spark.range(0, 30).selectExpr(*key_exprs, "1L AS size"))
    candidate.publish(
        "mart", spark.range(5, 35).selectExpr(*key_exprs, "id % 2 AS size")
    )
    expected = values(builds.compare_builds(published, candidate, single_pass))

    monkeypatch.setattr(
        builds, "_PASS_ROWS_PER_CORE", 20 / spark.sparkContext.defaultParallelism
    )
    assert values(builds.compare_builds(published, candidate, multi_pass)) == expected
    assert len(multi_pass.current().folders(builds.RESTATED_ROWS)) == 3
    restated_rows = values(multi_pass.read(builds.RESTATED_ROWS))
    assert (
        restated_rows == values(single_pass.read(builds.RESTATED_ROWS))
        and len(restated_rows) == 5 + 12 + 5
    )
