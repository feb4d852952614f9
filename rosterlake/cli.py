"""Build, test, refresh, query and export a people-analytics warehouse."""

import inspect
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterlake.history import as_known
from rosterlake.incremental import schedule
from rosterlake.incremental.refresh import refreshed_calendar
from rosterlake.insights import narrative, scorecard
from rosterlake.models.catalog import INTERMEDIATE, MARTS, STAGING, Models
from rosterlake.operators.execution import materialize
from rosterlake.org import membership
from rosterlake.periods import CALENDAR_CONF_KEY, ReportingCalendar
from rosterlake.plans import build, dashboard, export, publish
from rosterlake.quality import builds, constraints
from rosterlake.quality.standard_rules import build_standard_rules
from rosterlake.registry import get_all_queries
from rosterlake.session import build_session
from rosterlake.sources import csv_files
from rosterlake.sources.raw import RawTables
from rosterlake.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES
from rosterlake.sources.store import TableStore
from rosterlake.streaming import live_tables, runner

_MODELS = [*STAGING, *INTERMEDIATE, *MARTS]
_QUOTED_TEXT = r"""(['"])(?:\\.|(?!\1)[^\\])*\1"""


class _Context:
    """The places and months that a command's options name."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options

    @cached_property
    def calendar(self) -> ReportingCalendar:
        """The months asked for; an end that isn't given is that of the table's last refresh, or else build."""
        tables = self.store.current()
        known = refreshed_calendar(
            tables, self.options.refreshed
        ) or build.built_calendar(tables)
        first = self.options.first_month
        last = self.options.last_month
        return ReportingCalendar(first or known.first_month, last or known.last_month)

    @cached_property
    def store(self) -> TableStore:
        """The warehouse, or scratch space if none is named."""
        return TableStore(self.spark, self.options.warehouse)

    def given(self, check: Sequence[str] = ()) -> RawTables | None:
        """The raw tables in ``--input``, if there is one."""
        return self.options.input and RawTables.from_parquet(
            self.spark, self.options.input, check
        )

    def sources(self) -> RawTables:
        """The sources that the warehouse holds; the others from ``--input`` or from where they last were."""
        return RawTables.from_store(self.store, self.given())

    def with_rules(self, raw: RawTables) -> RawTables:
        """``raw`` with the tests in ``--rules``, or with the standard ones if it has none."""
        if not (self.options.rules or "quality_rules" in raw.locations):
            return raw.replacing("quality_rules", build_standard_rules(self.spark))
        if not self.options.rules:
            return raw
        rules = self.spark.read.json(
            self.options.rules, RAW_SCHEMAS["quality_rules"], mode="FAILFAST"
        )
        return raw.replacing("quality_rules", rules)

    def integrity_rules(self) -> Sequence[constraints.IntegrityRule]:
        """The keys and references in ``--integrity``; else the warehouse's own, or the standard ones."""
        if self.options.integrity:
            return constraints.read_rules(self.spark, self.options.integrity)
        return (
            build.declared_integrity_rules(self.store.current())
            or constraints.STANDARD_RULES
        )

    def show(self, rows: DataFrame) -> None:
        rows.show(self.options.rows, truncate=False)


def _load(context: _Context) -> None:
    """Load the six CSV exports into the warehouse's raw tables."""
    csv_files.load_exports(
        context.options.exports, context.store, single_line=context.options.single_line
    )
    context.show(build.row_counts(context.store.current(), SOURCE_TABLES))


def _build(context: _Context) -> None:
    """Rebuild the calendar and all marts, and run all declared tests."""
    raw = context.with_rules(context.given(check=SOURCE_TABLES) or context.sources())
    context.show(
        build.build(raw, context.store, context.calendar, context.integrity_rules())
    )


def _publish(context: _Context) -> None:
    """Build the warehouse, and publish its sources, views and marts in the catalog."""
    raw = context.given(check=SOURCE_TABLES) or context.sources()
    prefix = context.options.prefix
    publish.publish_warehouse(raw, context.store, context.calendar, prefix)
    print(*publish.catalog_names(prefix).values(), sep="\n")


def _rebuild(context: _Context) -> None:
    """Replace one source by its new CSV export, and rebuild what derives from it."""
    options = context.options
    source = context.options.source
    rows = csv_files.read_export(
        context.spark, options.exports, source, source in options.single_line
    )
    context.show(build.rebuild_downstream(context.store, source, rows))


def _test(context: _Context) -> int:
    """Run the declared tests without building; exit with 1 unless all pass."""
    raw = context.with_rules(context.sources())
    rules = raw["quality_rules"]
    if context.options.model:
        rules = rules.filter(rules["model_name"].isin(context.options.model))
    results = build.run_tests(
        context.store.current(), Models(raw, context.calendar, shared=True), rules
    )
    failed = results.filter("status != 'pass'").orderBy("rule_id").collect()
    for test in failed:
        print(
            f"{test.status}: {test.test_kind} on {test.model_name}.{test.tested_column} ({test.failures})"
        )
    return 1 if failed else 0


def _integrity(context: _Context) -> int:
    """List repeated keys, dangling references and faulty rules without building; exit with 1 if there are any."""
    models = Models(context.sources(), context.calendar, shared=True)
    failures = materialize(
        build.integrity_failures(
            context.store.current(), models, context.integrity_rules()
        )
    )
    context.show(failures.orderBy(failures["row_count"].desc()))
    return 0 if failures.isEmpty() else 1


def _export(context: _Context) -> None:
    """Write the stored marts as CSV."""
    context.show(
        export.export_marts(
            context.store, context.options.to, context.options.compression
        )
    )


def _dashboard(context: _Context) -> None:
    """Take in the new rows in --input, rebuild and test all marts, and replace the CSV export."""
    batch = context.with_rules(context.given(check=[*SOURCE_TABLES, "raw_ats_lines"]))
    options = context.options
    last_month = context.calendar.last_month
    context.show(
        dashboard.refresh_dashboard(
            batch, last_month, context.store, options.to, options.compression
        )
    )


def _sizes(context: _Context) -> int:
    """Compare each mart's size with that of the build checked before; exit with 1 unless all pass."""
    results = builds.assert_row_counts(context.store, context.options.allowed_change)
    context.show(results)
    return 0 if results.filter("status != 'pass'").isEmpty() else 1


def _compare(context: _Context) -> None:
    """Show which months of the published warehouse this one rewrites."""
    published, output = (
        TableStore(context.spark, root)
        for root in (context.options.published, context.options.to)
    )
    report = builds.compare_builds(published, context.store, output)
    context.show(
        report.filter("added + removed + changed > 0").orderBy(
            "table_name", "report_month"
        )
    )


def _refresh(context: _Context) -> None:
    """Update one table from the rows loaded since its last refresh."""
    options = context.options
    schedule.run_incremental_refresh(
        options.refreshed,
        context.sources(),
        context.store,
        context.calendar,
        options.before,
    )


def _stream(context: _Context) -> None:
    """Keep a live table current from the files in --input."""
    options = context.options
    writer = live_tables.build_live_table_writer(
        options.table, options.input, context.store, context.calendar
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        runner.drain(writer)


def _report(context: _Context) -> None:
    """Write this month's department summaries from the stored marts."""
    marts = {name: context.store.read(name) for name in narrative.SOURCE_MARTS}
    reports = narrative.publish_reports(marts, context.store, context.calendar)
    context.show(reports.orderBy("department", "topic"))


def _scorecard(context: _Context) -> None:
    """Replace the department scorecard by that of the stored marts, and show its last month."""
    rows = scorecard.publish_scorecard(context.store)
    context.show(rows.filter(context.calendar.last(1).covers()).orderBy("department"))


def _known(context: _Context) -> None:
    """Show the employee history as it was known on a day, from the stored employee_history_as_known."""
    context.show(
        as_known.get_history_as_of(
            context.store.read(as_known.TABLE), context.options.day
        )
    )


def _under(context: _Context) -> None:
    """Show everyone under a leader, or a stored table's rows for them, from the stored org_membership_index."""
    index = context.store.read(membership.TABLE)
    leader = context.options.leader
    table = context.options.table
    if table:
        context.show(
            membership.filter_to_leader_org(context.store.read(table), index, leader)
        )
    else:
        context.show(membership.get_subordinates(index, leader))


def _query(context: _Context) -> None:
    """Run a named query on --input; with --warehouse, keep its result there."""
    name = context.options.name
    warehouse = context.options.warehouse
    query = get_all_queries()[name]
    context.spark.conf.set(CALENDAR_CONF_KEY, str(context.calendar))
    if "output" in inspect.signature(query).parameters:
        context.show(query(context.spark, context.options.input, output=warehouse))
        return
    rows = query(context.spark, context.options.input)
    context.show(context.store.publish(name, rows) if warehouse else rows)


def _sql(context: _Context) -> None:
    """Run Spark SQL on the stored tables and the staging and intermediate models."""
    statement = context.options.statement
    tables = context.store.current()
    words = re.findall(r"\w+", re.sub(_QUOTED_TEXT, " ", statement.lower()))
    build.create_views(
        tables,
        Models(context.sources(), context.calendar),
        {*tables, *_MODELS} & set(words),
    )
    context.show(context.spark.sql(statement))


def _tables(context: _Context) -> None:
    """List where each stored table lies, or what is no longer needed of the warehouse and of the export in --to."""
    if context.options.unused:
        exports = (
            export.earlier_exports(context.spark, context.options.to)
            if context.options.to
            else []
        )
        print(*context.store.unused_folders(), *exports, sep="\n")
    else:
        tables = context.store.current()
        for name in sorted(tables):
            print(name, *tables.folders(name))


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


# The options that several commands take.
_OPTIONS = {
    "warehouse": {"help": "location of the stored tables"},
    "input": {
        "help": "folder of raw Parquet tables (default: the warehouse's own sources)"
    },
    "exports": {"help": "folder of the source systems' CSV exports"},
    "rules": {
        "help": "JSON-lines file of declared tests (default: the input's, or the standard ones)"
    },
    "integrity": {
        "help": "JSON-lines file of keys and references (default: the warehouse's, or the standard ones)"
    },
    "first-month": {
        "type": _month,
        "metavar": "YYYY-MM",
        "help": "default: as in the last build",
    },
    "last-month": {
        "type": _month,
        "metavar": "YYYY-MM",
        "help": "default: as in the last build",
    },
    "single-line": {
        "nargs": "+",
        "default": (),
        "choices": SOURCE_TABLES,
        "metavar": "SOURCE",
        "help": "exports without line breaks inside fields, whose files can be read by many tasks each",
    },
    "to": {"help": "the folder to write to"},
    "compression": {
        "choices": ["gzip"],
        "help": "how to compress the CSV files (default: not at all)",
    },
    "rows": {
        "type": int,
        "default": 50,
        "help": "how many rows of the result to print",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    parser.set_defaults(
        **{
            name.replace("-", "_"): spec.get("default")
            for name, spec in _OPTIONS.items()
        }
    )
    parser.set_defaults(refreshed=None)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, required: str, optional: str = "") -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in [*required.split(), *optional.split()]:
            options.add_argument(
                f"--{name}", required=name in required.split(), **_OPTIONS[name]
            )
        return options

    months = "first-month last-month"
    command(_load, "exports warehouse", "single-line")
    command(_build, "warehouse", f"input rules integrity {months}")
    published = command(_publish, "warehouse", f"input {months}")
    published.add_argument(
        "--prefix",
        default=publish.DEFAULT_PREFIX,
        help="what the four namespaces start with",
    )
    rebuild = command(_rebuild, "exports warehouse", "single-line")
    rebuild.add_argument("source", choices=SOURCE_TABLES)
    test = command(_test, "", f"warehouse input rules {months}")
    test.add_argument(
        "--model",
        action="append",
        choices=_MODELS,
        metavar="NAME",
        help="test only these",
    )
    command(_integrity, "", f"warehouse input integrity {months} rows")
    command(_export, "warehouse to", "compression")
    command(_dashboard, "input warehouse to", "rules last-month compression")
    command(_sizes, "warehouse").add_argument(
        "--allowed-change", type=float, default=0.05, metavar="SHARE"
    )
    compare = command(_compare, "warehouse", "to rows")
    compare.add_argument(
        "--published", required=True, help="location of the build that readers have now"
    )
    refresh = command(_refresh, "warehouse", f"input {months}")
    refresh.add_argument("refreshed", choices=schedule.JOBS)
    refresh.add_argument(
        "--before",
        type=date.fromisoformat,
        default=date.today(),
        help="load cut-off day",
    )
    stream = command(_stream, "input warehouse", months)
    stream.add_argument("table", choices=live_tables.SOURCES)
    stream.add_argument(
        "--every", help="keep running, e.g. '5 minutes' (default: stop when caught up)"
    )
    command(_report, "warehouse", "last-month rows")
    command(_scorecard, "warehouse", "rows")
    command(_known, "warehouse", "rows").add_argument(
        "day", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    under = command(_under, "warehouse", "rows")
    under.add_argument("leader", help="an employee id")
    under.add_argument("--table", help="a stored table with an employee_id")
    query = command(_query, "input", f"warehouse {months} rows")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    command(_sql, "", f"warehouse input {months} rows").add_argument("statement")
    command(_tables, "warehouse", "to").add_argument("--unused", action="store_true")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if not (options.input or options.warehouse):
        parser.error("name the data with --input or --warehouse")
    return options.run(_Context(build_session(), options)) or 0
