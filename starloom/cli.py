"""Command-line interface. Commands return exit status 1 if the data fails a check, otherwise 0."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom import jobs
from starloom.audits.changes import compare_marts
from starloom.audits.dictionary import build_data_dictionary
from starloom.operators.frames import count_model_rows
from starloom.plans.archive import archive_before
from starloom.plans.build import (
    LINES_TABLE,
    MARTS,
    build_from_sources,
    open_models,
    with_dependants,
)
from starloom.plans.refresh import build_from_loaded, load_files, refresh
from starloom.quality.declared import DECLARED_RULES, get_rules_for_models
from starloom.quality.freshness import freshness
from starloom.quality.suite import SuiteOutcome, run_suite, verdicts
from starloom.session import DEFAULT_THREADS, start_session
from starloom.sources.export import REPORT_TABLE, ExportRefused, LoadedExport
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse

MAX_DISPLAY_ROWS = 100
TESTED_MODELS = tuple(dict.fromkeys(rule.model for rule in DECLARED_RULES))

# Parsers for job option values, keyed by the parameter's type annotation.
OPTION_TYPES = {
    str: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
}


def load_command(args: Namespace) -> int:
    """Load the CSV export into the raw report table, and the state mapping if one is given."""
    _print_counts(
        load_files(
            _open_warehouse(args), args.export, args.states, **_load_options(args)
        )
    )
    return 0


def build_command(args: Namespace) -> int:
    """Build the star schema from the loaded tables or the Parquet tables in a data folder."""
    warehouse = _open_warehouse(args)
    selected_marts = (
        with_dependants(args.select) if args.with_dependants else args.select
    )
    options = {"select": selected_marts, "resume": args.resume, "threads": args.threads}
    if args.data:
        models = build_from_sources(warehouse, args.data, **options)
    else:
        models = build_from_loaded(warehouse, **options)
    _show(count_model_rows(models))
    return 0


def check_command(args: Namespace) -> int:
    """Run the declared tests on the built models."""
    warehouse = _open_warehouse(args)
    return _report_outcome(
        run_suite(warehouse, open_models(warehouse), get_rules_for_models(*args.select))
    )


def refresh_command(args: Namespace) -> int:
    """Load CSV files, build the star schema from them and test it."""
    result = refresh(
        _open_warehouse(args),
        args.export,
        args.states,
        args.threads,
        **_load_options(args),
    )
    _print_counts(result.loaded)
    return _report_outcome(result.tests)


def archive_command(args: Namespace) -> int:
    """Archive fact rows before a cutoff date, with their dimension members, to another schema."""
    warehouse = _open_warehouse(args)
    _show(
        archive_before(warehouse, warehouse.beside(args.into), args.before).orderBy(
            "model"
        )
    )
    return 0


def freshness_command(args: Namespace) -> int:
    """Check the age of the latest order in the loaded report or the report in a data folder."""
    warehouse = _open_warehouse(args)
    if args.data:
        report = read_source(warehouse.spark, args.data, REPORT_TABLE)
    else:
        report = warehouse.read(REPORT_TABLE)
    check = freshness(report, [args.as_of]).first()
    print(
        f"{check.status}: the newest order is of {check.newest_date}, {check.age_days} days old"
    )
    return int(check.status == "error")


def describe_command(args: Namespace) -> int:
    """Show the description, tests and null count of each column in the built marts."""
    warehouse = _open_warehouse(args)
    marts = {name: df for name, df in open_models(warehouse).items() if name in MARTS}
    dictionary_df = build_data_dictionary(warehouse.spark, marts).orderBy(
        "model", "position"
    )
    dictionary_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def compare_command(args: Namespace) -> int:
    """Count the rows that differ between the built marts and those in another schema."""
    warehouse = _open_warehouse(args)
    baseline = warehouse.beside(args.against)
    old, new = (
        {name: source.read(name) for name in MARTS} for source in (baseline, warehouse)
    )
    _show(compare_marts(warehouse.spark, old, new).orderBy("model"))
    return 0


def sql_command(args: Namespace) -> int:
    """Run a SQL statement with every stored table and model registered as a temporary view."""
    warehouse = _open_warehouse(args)
    tables = {name: warehouse.read(name) for name in warehouse.table_names()}
    models = open_models(warehouse) if LINES_TABLE in tables else {}
    for name, df in (models | tables).items():
        df.createOrReplaceTempView(name)
    _show(warehouse.spark.sql(args.statement))
    return 0


def run_command(args: Namespace) -> int:
    """Run one job on a data folder, and show or save its result."""
    warehouse = _open_warehouse(args)
    job = getattr(jobs, args.job)
    options = _parse_job_options(job, args.set)
    if "target" in inspect.signature(job).parameters:
        options["target"] = warehouse
    result = job(warehouse.spark, args.data, **options)
    _show(warehouse.replace(args.save_as, result) if args.save_as else result)
    return 0


def jobs_command(args: Namespace) -> int:
    """List the jobs available to `run`, with their options."""
    for name in jobs.__all__:
        job = getattr(jobs, name)
        options = "".join(
            f" [{option.name}={option.default}]"
            for option in _get_option_parameters(job)
        )
        print(f"{name}{options}\n    {_get_docstring_summary(job)}")
    return 0


def compact_command(args: Namespace) -> int:
    """Compact tables fragmented by incremental writes, and list unused folders."""
    warehouse = _open_warehouse(args)
    for table in map(warehouse.table, warehouse.table_names()):
        table.compact()
        for folder in table.unused_folders():
            print(folder)
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description="A sales warehouse on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[[Namespace], int]) -> ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        sub.set_defaults(command=command)
        if command is not jobs_command:
            sub.add_argument(
                "--warehouse", required=True, help="the folder that holds the schemas"
            )
            sub.add_argument("--schema", help="the target schema (default: main)")
        return sub

    load_parser = add_command("load", load_command)
    build_subparser = add_command("build", build_command)
    test_parser = add_command("test", check_command)
    refresh_parser = add_command("refresh", refresh_command)
    freshness_parser = add_command("freshness", freshness_command)
    sql_parser = add_command("sql", sql_command)
    compare_parser = add_command("compare", compare_command)
    run_parser = add_command("run", run_command)
    archive_parser = add_command("archive", archive_command)
    add_command("jobs", jobs_command)
    add_command("describe", describe_command)
    add_command("compact", compact_command)

    for sub in (load_parser, refresh_parser):
        sub.add_argument(
            "--export", required=True, help="a CSV file, or a folder of them"
        )
        sub.add_argument(
            "--states", help="a CSV list of state codes, to replace the one in use"
        )
        sub.add_argument(
            "--by-header", action="store_true", help="bind columns by header name"
        )
        sub.add_argument(
            "--force", action="store_true", help="accept an odd header or no rows"
        )
    for sub in (build_subparser, freshness_parser, run_parser):
        sub.add_argument(
            "--data",
            required=sub is run_parser,
            help="the folder with the source tables",
        )
    for sub in (build_subparser, refresh_parser):
        sub.add_argument(
            "--threads", type=int, default=DEFAULT_THREADS, help="tables at a time"
        )
    build_subparser.add_argument(
        "--select", nargs="+", choices=MARTS, default=MARTS, metavar="MART"
    )
    build_subparser.add_argument(
        "--with-dependants", action="store_true", help="also rebuild the fact"
    )
    build_subparser.add_argument(
        "--resume", action="store_true", help="carry on a build that stopped"
    )
    test_parser.add_argument(
        "--select",
        nargs="+",
        choices=TESTED_MODELS,
        default=TESTED_MODELS,
        metavar="MODEL",
    )
    freshness_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )
    archive_parser.add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="DATE"
    )
    archive_parser.add_argument(
        "--into", default="archive", metavar="SCHEMA", help="(default: archive)"
    )
    sql_parser.add_argument("statement")
    compare_parser.add_argument(
        "--against", required=True, metavar="SCHEMA", help="the earlier build"
    )
    run_parser.add_argument("job", choices=jobs.__all__, metavar="job")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the whole result as this table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        return args.command(args)
    except FileNotFoundError as error:
        raise SystemExit(f"{error}: load or build it first") from None
    except ExportRefused as export_error:
        print(
            f"The export was refused, and the report and the marts are unchanged: {export_error}"
        )
        return 1


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(start_session(), args.warehouse, args.schema)


def _load_options(args: Namespace) -> dict[str, bool]:
    return {"guarded": not args.force, "by_header": args.by_header}


def _print_counts(loaded: LoadedExport) -> None:
    print(
        f"{loaded.report.count()} rows loaded, {loaded.rejected.count()} lines rejected"
    )


def _get_option_parameters(job: Callable) -> list[inspect.Parameter]:
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in OPTION_TYPES
    ]


def _parse_job_options(job: Callable, settings: Sequence[str]) -> dict:
    parsers = {
        option.name: OPTION_TYPES[option.annotation]
        for option in _get_option_parameters(job)
    }
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parsers:
            raise SystemExit(
                f"{job.__name__} has no option {name}; see `starloom jobs`"
            )
        try:
            options[name] = parsers[name](raw_value)
        except ValueError:
            raise SystemExit(f"{raw_value!r} is not a valid {name}") from None
    return options


def _report_outcome(outcome: SuiteOutcome) -> int:
    _show(verdicts(outcome.results).orderBy("model"))
    if not outcome.passed:
        _show(outcome.results.where("NOT passed").orderBy("model", "column_name"))
    return int(not outcome.passed)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
