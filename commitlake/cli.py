"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.bronze import ingest, quarantine
from commitlake.catalogue import discover_queries
from commitlake.functions.time import date_range
from commitlake.gold import export, publishing, reconciliation
from commitlake.plans import lake, migration, stages
from commitlake.session import build_session
from commitlake.silver import audit, compaction, repair
from commitlake.silver.loading import open_silver
from commitlake.sources.dumps import distinct_hours
from commitlake.sources.publishers import Source, TableSource, WebSource
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TABLE_FORMAT_CONF, open_table
from commitlake.streaming import (
    consistency,
    daily,
    first_push,
    sessions,
    silence,
    silver_load,
)

Arguments = argparse.Namespace

QUERIES = discover_queries()
GOLD_BY_NAME = {table.name: table for table in publishing.GOLD_TABLES}

STREAM_JOBS = {
    "repo-health": daily.RepoHealth,
    "contributor-consistency": consistency.ContributorConsistency,
    "repo-silence": silence.RepoSilence,
    "branch-counts": daily.BranchCounts,
    "event-volume": daily.EventVolume,
    "trending-repos": daily.TrendingRepos,
    "push-sessions": sessions.PushSessions,
    "branch-first-push": first_push.BranchFirstPush,
    "silver": silver_load.SilverLoad,
}

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "--url": {
        "help": "address of the hourly dumps, with {hour:%%Y-%%m-%%d-%%H} or the like in it"
    },
    "--listing": {
        "help": "instead of --url: Parquet table of dump_hour and published_at"
    },
    "--lines": {"help": "instead of --url: Parquet table of dump_hour and line"},
    "--dumps": {
        "required": True,
        "help": "Parquet table of line_id, dump_hour and line",
    },
    "--runs": {
        "help": "Parquet table of run_id and started_at (default: one run, now)"
    },
    "--look-back": {
        "type": int,
        "default": ingest.DEFAULT_LOOKBACK.farthest,
        "metavar": "HOURS",
    },
    "--events": {"required": True, "help": "Parquet table of parsed events"},
    "--load-id": {
        "required": True,
        "help": "names the batch, so that it is appended only once",
    },
    "--lake": {
        "required": True,
        "help": "folder that holds bronze, silver, gold and state",
    },
    "--bronze": {"required": True, "help": "root of the hourly folders"},
    "--silver": {"required": True, "help": "folder, or table:<name>"},
    "--gold": {"required": True, "help": "folder, or table:<namespace>"},
    "--folder": {"required": True, "help": "gets one subfolder for each table"},
    "--namespace": {"required": True, "help": "of the catalog tables, such as lake.db"},
    "--then-load": {
        "metavar": "EVENTS",
        "help": "Parquet table of events to load afterwards",
    },
    "--table": {"required": True, "help": "location of the table to write"},
    "--only": {"nargs": "+", "choices": GOLD_BY_NAME, "default": list(GOLD_BY_NAME)},
    "--top-n": {
        "type": int,
        "help": "length of the rankings (default: each table's own)",
    },
    "--day": {**_DATE, "help": "read only this day's folders"},
    "--first": {**_DATE, "required": True},
    "--last": {**_DATE, "required": True},
    "--only-missing": {
        "action": "store_true",
        "help": "skip keys that the table already holds",
    },
    "--in-place": {"action": "store_true", "help": "keep no backup of the old table"},
    "--retry-pause": {"type": float, "default": 300, "metavar": "SECONDS"},
    "job": {"choices": STREAM_JOBS},
    "--input": {
        "required": True,
        "help": "bronze root, or silver folder for jobs on silver rows",
    },
    "--state": {
        "required": True,
        "help": "shared folder for the stream's checkpoint and records",
    },
    "--interval": {
        "help": "keep running, such as '5 minutes' (default: stop once caught up)"
    },
    "gold_table": {"choices": GOLD_BY_NAME},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new Parquet folder for the result (default: show the first rows)"
    },
}
_SOURCE_ARGUMENTS = ("--url", "--listing", "--lines", "--runs", "--look-back")

_commands: list[
    tuple[str, tuple[str, ...], Callable[[SparkSession, Arguments], int | None]]
] = []


def _register_command(name: str, *arguments: str):
    def register(action):
        _commands.append((name, arguments, action))
        return action

    return register


@_register_command("ingest", *_SOURCE_ARGUMENTS, "--bronze")
def _ingest(spark: SparkSession, args: Arguments) -> int:
    """Ingest the latest published dump. Fails if no run finds one."""
    lookback = ingest.LookbackWindow(args.look_back)
    report = ingest.ingest(
        _get_runs(spark, args), _source(spark, args), args.bronze, lookback
    )
    report.orderBy(F.desc("run_id")).show(truncate=False)
    return int(report.filter(F.col("status") == "landed").isEmpty())


@_register_command("backfill", *_SOURCE_ARGUMENTS, "--bronze")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill published hours missing from bronze; with --url, only within the lookback window."""
    ingest.backfill(_source(spark, args), args.bronze).groupBy("status").count().show()


@_register_command("quarantine", "--dumps", "--table")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Validate raw lines and store the valid and invalid ones separately."""
    validated_table = open_table(spark, args.table, quarantine.VALIDATED_LINES)
    quarantine.validate_and_store_lines(spark.read.parquet(args.dumps), validated_table)


@_register_command("silver", "--bronze", "--silver", "--day", "--only-missing")
def _silver(spark: SparkSession, args: Arguments) -> None:
    """Clean bronze data and load it into the silver table."""
    stages.run_silver(spark, args.bronze, args.silver, args.day, args.only_missing)


@_register_command("validate", "--silver")
def _validate(spark: SparkSession, args: Arguments) -> int:
    """Show silver partitions that violate a data quality rule. Fails if there are any."""
    report = audit.validate(stages.require_silver(spark, args.silver))
    return _report_violations(report.filter(~F.col("passed")))


@_register_command("repair", "--silver", "--in-place")
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate silver by key and rewrite each row to its UTC partition."""
    repair.repair(open_silver(spark, args.silver), args.in_place)


@_register_command("compact", "--silver")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the silver table."""
    compacted_partitions = compaction.compact(open_silver(spark, args.silver))
    print(f"compacted {len(compacted_partitions)} partitions")


@_register_command("gold", "--silver", "--gold", "--only", "--top-n")
def _gold(spark: SparkSession, args: Arguments) -> None:
    """Publish the gold tables from the full silver table."""
    stages.run_gold(spark, args.silver, args.gold, _get_gold_tables(args))


@_register_command(
    "refresh", "--silver", "--gold", "--first", "--last", "--only", "--top-n"
)
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Recompute the gold tables for a range of dates."""
    refresh_scope = publishing.Touched.on(date_range(args.first, args.last))
    commits = stages.require_silver(spark, args.silver)
    publishing.refresh(commits, args.gold, refresh_scope, _get_gold_tables(args))


@_register_command("reconcile", "--silver", "--gold", "--only", "--top-n")
def _reconcile(spark: SparkSession, args: Arguments) -> int:
    """Show gold partitions that are out of sync with silver. Fails if there are any."""
    commits = stages.require_silver(spark, args.silver)
    report = reconciliation.reconcile(commits, args.gold, _get_gold_tables(args))
    return _report_violations(report.filter(F.col("status") != "current"))


@_register_command("show", "gold_table", "--gold")
def _show(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of a gold table."""
    table = GOLD_BY_NAME[args.gold_table]
    table.in_reading_order(table.open(spark, args.gold).read()).show()


@_register_command("export", "--gold", "--folder", "--only")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the gold tables as JSON Lines, sorted in display order."""
    export.export_gold(
        spark, args.gold, args.folder, [GOLD_BY_NAME[name] for name in args.only]
    )


@_register_command("migrate", "--lake", "--namespace", "--then-load")
def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Copy a path-based lake into catalog tables using --table-format, and verify the copies."""
    catalog = migration.migrate(spark, args.lake, args.namespace, args.table_format)
    if args.then_load:
        migration.load_and_maintain(catalog, spark.read.parquet(args.then_load))


@_register_command("load", "--events", "--lake", "--load-id", "--retry-pause")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Append a batch of events to silver, then publish gold."""
    events = spark.read.parquet(args.events)
    retry_policy = stages.RetryPolicy(pause_seconds=args.retry_pause)
    lake.append_and_publish(
        events, lake.Lake.under(args.lake), args.load_id, retry_policy
    )


@_register_command("cycle", *_SOURCE_ARGUMENTS, "--lake", "--retry-pause")
def _cycle(spark: SparkSession, args: Arguments) -> None:
    """Ingest, load silver and update gold. Meant to run every hour."""
    lake.run_cycle(
        _get_runs(spark, args),
        _source(spark, args),
        lake.Lake.under(args.lake),
        ingest.LookbackWindow(args.look_back),
        stages.RetryPolicy(pause_seconds=args.retry_pause),
    )


@_register_command("stream", "job", "--input", "--table", "--state", "--interval")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    job = STREAM_JOBS[args.job](spark, args.table, args.state)
    job.start(job.feed(spark, args.input), args.interval).awaitTermination()


@_register_command("current", "job", "--table", "--state", "--output")
def _read_stream_table(spark: SparkSession, args: Arguments) -> None:
    """Show or write the current contents of a streaming job's table."""
    _write_or_show(
        STREAM_JOBS[args.job](spark, args.table, args.state).result(), args.output
    )


@_register_command("query", "name", "--data", "--output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _report_violations(violations: DataFrame) -> int:
    violations = materialize(violations, "faults")
    violations.show()
    return int(not violations.isEmpty())


def _source(spark: SparkSession, args: Arguments) -> Source:
    if args.url:
        candidate_hours = ingest.get_candidate_hours(
            _get_runs(spark, args), ingest.LookbackWindow(args.look_back)
        )
        return WebSource(spark, args.url, distinct_hours(candidate_hours))
    if not (args.listing and args.lines):
        raise SystemExit("give either --url, or --listing and --lines")
    return TableSource(spark.read.parquet(args.listing), spark.read.parquet(args.lines))


def _get_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.runs:
        return spark.read.parquet(args.runs)
    return (
        spark.range(1)
        .toDF("run_id")
        .withColumn("started_at", F.lit(dt.datetime.now(dt.UTC)))
    )


def _get_gold_tables(args: Arguments) -> list[publishing.GoldTable]:
    options = {} if args.top_n is None else {"top_n": args.top_n}
    return [GOLD_BY_NAME[name].with_options(**options) for name in args.only]


def parse_args(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments. Run the selected command with `args.action(spark, args)`."""
    parser = argparse.ArgumentParser(prog="commitlake", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    parser.add_argument(
        "--table-format", help="of table:<name> locations, such as iceberg"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, arguments, action in _commands:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own SparkSession and return its exit code."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("commitlake").setLevel(logging.INFO)
    spark_conf = {TABLE_FORMAT_CONF: args.table_format} if args.table_format else {}
    with build_session(f"commitlake {args.command}", args.master, spark_conf) as spark:
        return args.action(spark, args) or 0
