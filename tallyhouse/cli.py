"""Command-line interface. The master and all other Spark settings come from `spark-submit`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.registry import FACTS, LAYERS, MODELS, build_empty_models
from tallyhouse.operators.frames import DataValidationError, raise_if_any_rows
from tallyhouse.plans.backlog import replay_backlog
from tallyhouse.plans.build import BuildResult, QualityGateError
from tallyhouse.plans.catalog import publish_to_catalog
from tallyhouse.plans.elt import (
    BUILD_TIMEOUT_SECONDS,
    RetryPolicy,
    build_with_timeout,
    run_elt,
)
from tallyhouse.plans.quarantine import release_resolved
from tallyhouse.plans.reports import data_dictionary
from tallyhouse.plans.trial import TrialBuild
from tallyhouse.plans.upkeep import find_obsolete_paths, stored_tables
from tallyhouse.plans.warehouse import PRODUCTION, Warehouse
from tallyhouse.quality.declared_rules import (
    rules_to_checks,
    checks_to_rules,
    run_declared_rules,
)
from tallyhouse.quality.suite import WAREHOUSE_CHECKS
from tallyhouse.queries.directory import all_queries
from tallyhouse.schemas import FEED_SCHEMA, RULES_SCHEMA, SchemaMismatchError
from tallyhouse.session import session_builder
from tallyhouse.sources.csv_dump import ROWS_PER_FILE, write_csv_dump
from tallyhouse.sources.exports import open_exports
from tallyhouse.sources.parquet import read_parquet
from tallyhouse.sources.rows import MISSING_TOKENS, null_placeholders
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.table import MissingTableError
from tallyhouse.streaming.batches import bounded_reader, feed_stream
from tallyhouse.streaming.ingest import (
    AppendExports,
    AppendDeduplicatedLog,
    MergeSilver,
    UpsertLanding,
)
from tallyhouse.streaming.monitors import GradeHours, TrackMissingQuantities
from tallyhouse.streaming.serving import AddDimensionMembers, MaintainMonthlyRevenue

_FEED_JOBS = {
    job.name: job
    for job in (
        UpsertLanding,
        AppendDeduplicatedLog,
        MergeSilver,
        AddDimensionMembers,
        MaintainMonthlyRevenue,
        GradeHours,
        TrackMissingQuantities,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a table is missing or the data fails a check or strict validation."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.command(session_builder().getOrCreate(), options)
    except (
        MissingTableError,
        QualityGateError,
        DataValidationError,
        SchemaMismatchError,
    ) as exc:
        if isinstance(exc, QualityGateError):
            _print_statuses(exc.result)
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new CSV exports, then build and check every layer."""
    result = run_elt(
        spark,
        options.source,
        options.warehouse,
        options.target,
        user=options.user,
        hold_back=options.hold_back,
        missing_tokens=MISSING_TOKENS if options.null_placeholders else (),
        **_build_options(spark, options),
    )
    _print_statuses(result)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import an external landing table from Parquet."""
    _warehouse(spark, options).landing.import_rows(spark.read.parquet(options.table))


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a Parquet feed into the landing table."""
    feed = read_parquet(spark, options.feed, FEED_SCHEMA)
    if options.null_placeholders:
        feed = null_placeholders(feed).select(FEED_SCHEMA.names)
    _warehouse(spark, options).landing.upsert_feed(feed, options.strict)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    warehouse = _warehouse(spark, options)
    if options.job == AppendExports.name:
        exports = open_exports(spark, options.source)
        job = AppendExports(warehouse, exports)
        source = exports.arrivals(bounded_reader(spark))
    else:
        job = _FEED_JOBS[options.job](warehouse)
        source = feed_stream(spark, options.source)
    if options.every:
        job.start(source, options.every).awaitTermination()
    else:
        _write_or_show(job.drain(source), options)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh models from the landing table and run their quality checks."""
    result = build_with_timeout(
        Warehouse(
            spark,
            options.warehouse,
            options.target,
            options.user,
            options.landing_table,
        ),
        options.select,
        full_refresh=options.full_refresh,
        skip_static=not options.rebuild_calendar,
        **_build_options(spark, options),
    )
    _print_statuses(result)


def _try(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build changed and downstream models in a developer's schemas, and diff them against the given target."""
    overrides = {
        name: resolve_name(function_path) for name, function_path in options.change
    }
    trial = TrialBuild(_warehouse(spark, options), options.developer, overrides)
    _write_or_show(trial.differences(trial.build()), options)


def _describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """List every field of the published models with its description, checks and null statistics."""
    _write_or_show(data_dictionary(_warehouse(spark, options)), options)


def _rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the standard checks as a rules table, to use as a template for custom rules."""
    _write_or_show(checks_to_rules(spark, WAREHOUSE_CHECKS), options)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the fact table from the unprocessed hours of a feed."""
    feed = read_parquet(spark, options.feed, FEED_SCHEMA)
    replay_backlog(_warehouse(spark, options).table(FACTS), feed, options.through_hour)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the published models against the rules in a Parquet table."""
    warehouse = _warehouse(spark, options)
    models = {name: warehouse.read(name) for name in warehouse.published()}
    if not models:
        raise MissingTableError(f"no model is published in {options.warehouse}")
    rule_results = stage(
        run_declared_rules(read_parquet(spark, options.rules, RULES_SCHEMA), models)
    )
    _write_or_show(rule_results, options)
    raise_if_any_rows(
        rule_results.filter("status IN ('error', 'invalid')"),
        "some rules fail or are invalid",
    )


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Release the quarantined transactions that now have a quantity."""
    _write_or_show(release_resolved(_warehouse(spark, options)), options)


def _dump(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a model as CSV files of bounded size."""
    write_csv_dump(
        _warehouse(spark, options).read(options.model),
        options.folder,
        options.rows_per_file,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish every model to the catalog, where it stays in sync with later loads and builds."""
    publish_to_catalog(_warehouse(spark, options))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a statement over the models, such as 'SELECT * FROM data_marts.agg_sales_monthly'."""
    _publish(spark, options)
    _write_or_show(spark.sql(options.statement), options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact every table modified by merges into a small number of sorted files."""
    for table in stored_tables(_warehouse(spark, options)):
        table.compact()


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data folders and files that recent table versions no longer reference."""
    for path in find_obsolete_paths(_warehouse(spark, options), options.keep_versions):
        print(path)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job or report on a folder of input tables."""
    query = all_queries()[options.name]
    store_kwargs = {"store": options.store} if options.store else {}
    if store_kwargs and "store" not in inspect.signature(query).parameters:
        sys.exit(
            f"error: {options.name} keeps nothing besides its result; use --output"
        )
    _write_or_show(query(spark, options.data, **store_kwargs), options)


def _build_options(spark: SparkSession, options: argparse.Namespace) -> dict:
    checks = WAREHOUSE_CHECKS
    if options.rules:
        checks = rules_to_checks(
            read_parquet(spark, options.rules, RULES_SCHEMA), build_empty_models(spark)
        )
    flags = {
        name: getattr(options, name)
        for name in ("check_changes_only", "gate_from", "take_late_rows", "strict")
    }
    return {
        "checks": checks,
        "seconds": options.time_limit or None,
        "retry": RetryPolicy(options.retries),
        **flags,
    }


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.target, options.user)


def _print_statuses(result: BuildResult) -> None:
    for name, status in result.status.items():
        print(f"{status:8}{name}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Transaction exports to revenue marts, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="folder of the warehouse")
    warehouse_args.add_argument(
        "--target", default=PRODUCTION, help="environment to use (default: %(default)s)"
    )
    warehouse_args.add_argument(
        "--user", help="owner of the schemas outside production"
    )
    build_args = argparse.ArgumentParser(add_help=False)
    check_group = build_args.add_mutually_exclusive_group()
    check_group.add_argument(
        "--gate-from",
        nargs="?",
        const=LAYERS[0],
        choices=LAYERS,
        help="let errors stop the build",
    )
    check_group.add_argument(
        "--check-changes-only",
        action="store_true",
        help="check the new rows and not whole tables",
    )
    build_args.add_argument(
        "--take-late-rows",
        action="store_true",
        help="also merge new rows with old stamps",
    )
    build_args.add_argument(
        "--strict", action="store_true", help="fail on invalid dates and numbers"
    )
    build_args.add_argument(
        "--rules", help="Parquet table of rules to check in place of the standard ones"
    )
    build_args.add_argument(
        "--time-limit",
        type=float,
        default=BUILD_TIMEOUT_SECONDS,
        help="seconds for a build; 0 for any",
    )
    build_args.add_argument(
        "--retries",
        type=int,
        default=RetryPolicy.retries,
        help="further tries of a failed stage",
    )
    placeholder_args = argparse.ArgumentParser(add_help=False)
    placeholder_args.add_argument(
        "--null-placeholders",
        action="store_true",
        help="read 'N/A' and the like as null",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print otherwise (default: %(default)s)",
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run, warehouse_args, build_args, placeholder_args)
    run.add_argument("source", help="a CSV export, or a folder of them")
    run.add_argument(
        "--hold-back",
        action="store_true",
        help="land nothing of a file that fails its checks",
    )

    add_command("import", _import, warehouse_args).add_argument(
        "table", help="Parquet file or folder"
    )

    feed = add_command("feed", _feed, warehouse_args, placeholder_args)
    feed.add_argument("feed", help="Parquet file or folder")
    feed.add_argument(
        "--strict",
        action="store_true",
        help="refuse a feed that repeats an id within an hour",
    )

    stream = add_command("stream", _stream, warehouse_args, output_args)
    stream.add_argument(
        "source",
        help="folder in which the feed's Parquet files, or the exports, appear",
    )
    stream.add_argument(
        "--job", choices=[*_FEED_JOBS, AppendExports.name], default=UpsertLanding.name
    )
    stream.add_argument(
        "--every", help="run for good at this interval, such as '1 minute'"
    )

    build = add_command("build", _build, warehouse_args, build_args)
    build.add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        default=MODELS,
        metavar="MODEL",
        help="only these models",
    )
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild incremental tables from scratch",
    )
    build.add_argument(
        "--rebuild-calendar",
        action="store_true",
        help="write the static calendar even if it exists",
    )
    build.add_argument(
        "--landing-table",
        help="Parquet table that another system keeps, to read where it lies",
    )

    trial = add_command("try", _try, warehouse_args, output_args)
    trial.add_argument("developer", help="owner of the schemas to build in")
    trial.add_argument(
        "--change",
        nargs=2,
        action="append",
        required=True,
        metavar=("MODEL", "MODULE:FUNCTION"),
    )

    replay = add_command("replay", _replay, warehouse_args)
    replay.add_argument("feed", help="Parquet file or folder")
    replay.add_argument(
        "--through-hour",
        help="start of the last hour to run, such as '2025-07-01 13:00:00'",
    )

    dump = add_command("dump", _dump, warehouse_args)
    dump.add_argument(
        "model", choices=MODELS, metavar="model", help="one of: %(choices)s"
    )
    dump.add_argument("folder", help="new folder for the files")
    dump.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    add_command("check", _check, warehouse_args, output_args).add_argument(
        "rules", help="Parquet file or folder"
    )
    add_command("rules", _rules, output_args)
    add_command("describe", _describe, warehouse_args, output_args)
    add_command("release", _release, warehouse_args, output_args)
    add_command("publish", _publish, warehouse_args)
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("compact", _compact, warehouse_args)
    add_command("obsolete", _obsolete, warehouse_args).add_argument(
        "--keep-versions", type=int, default=48
    )

    query = add_command("query", _query, output_args)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data", help="folder of input tables")
    query.add_argument(
        "--store",
        help="folder for the models, sketches and quarantines that the query keeps",
    )
    return parser
