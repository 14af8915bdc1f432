"""Command-line interface: ``python -m creditproof validate | query | list``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from creditproof.config import (
    DEFAULT_POLICY,
    DEFAULT_ROLES,
    ColumnRoles,
    Policy,
    load_settings,
)
from creditproof.plans.validation import ALL_MODULES, MODULES, run_validation
from creditproof.queries import catalog, runs
from creditproof.session import build_session
from creditproof.sources.report import FORMATS
from creditproof.sources.tables import write_table

# Row limit for previewing results that grow with the data. Results of a single validation run are shown in full.
_PREVIEW_ROWS = 50
# CLI options that map to query parameters. Each ``dest`` is the name of the parameter it sets.
_QUERY_OPTIONS = {
    "--date": {
        "dest": "as_of",
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD: the day of the validation",
    },
    "--start": {
        "dest": "start",
        "type": date.fromisoformat,
        "help": "the first day of the validation base",
    },
    "--cutoff": {
        "dest": "cutoff",
        "type": date.fromisoformat,
        "help": "the day from which a challenger scores",
    },
    "--key": {
        "dest": "key",
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns on which duplicates are counted",
    },
    "--score": {
        "dest": "score",
        "metavar": "COLUMN",
        "help": "the column to rank by instead of the PD",
    },
    "--target": {
        "dest": "target",
        "metavar": "COLUMN",
        "help": "the 0/1 column to use instead of the default flag",
    },
    "--higher-is-safer": {
        "dest": "higher_is_safer",
        "action": "store_true",
        "help": "the score falls with the risk",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditproof", description="Back-test credit-risk models on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    validate = subparsers.add_parser(
        "validate", help="validate a portfolio and write the report"
    )
    validate.add_argument(
        "--input", required=True, help="the portfolio, as a Parquet file or directory"
    )
    validate.add_argument("--output", required=True, help="the folder for the report")
    validate.add_argument(
        "--module", choices=[*MODULES, ALL_MODULES], default=ALL_MODULES
    )
    validate.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; default today",
    )
    validate.add_argument(
        "--settings", help="a JSON file with column roles and thresholds"
    )
    validate.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="the file format of the sheets",
    )
    validate.add_argument("--key", **_QUERY_OPTIONS["--key"])
    validate.set_defaults(command=_validate)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", choices=catalog(), metavar="NAME", help="one of those that 'list' shows"
    )
    query.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query.add_argument(
        "--output",
        help="a folder for the result and for the tables that the query stores",
    )
    query.add_argument("--settings", help="a JSON file with thresholds")
    for option, definition in _QUERY_OPTIONS.items():
        query.add_argument(option, **definition)
    query.set_defaults(command=_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def _validate(options: argparse.Namespace) -> None:
    roles, policy = _resolve_settings(options)
    spark = build_session()
    paths = (options.input, options.output)
    run = run_validation(
        spark,
        *paths,
        options.date,
        options.module,
        roles,
        policy,
        options.format,
        options.key,
    )
    for name in ("dq_record_summary", "dq_report", "executive_summary"):
        if name in run.tables:
            _show_sorted(run.tables[name])
    display_cols = [
        "finding_id",
        "module_name",
        "test_name",
        "segment",
        "severity",
        "rag_status",
        "finding_text",
    ]
    _show_sorted(run.findings.select(*display_cols))


def _query(options: argparse.Namespace) -> None:
    query = catalog()[options.name]
    query_kwargs = _build_query_arguments(options)
    result = query(build_session(), options.data, **query_kwargs)
    if options.output:
        result = write_table(result, options.output, options.name)
    is_single_run = (
        query.__module__ == runs.__name__ and query is not runs.run_validation_cycle
    )
    _show_sorted(result, None if is_single_run else _PREVIEW_ROWS)


def _build_query_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build the query's keyword arguments, raising ``ValueError`` for unsupported query options or column roles."""
    accepted_params = inspect.signature(catalog()[options.name]).parameters
    roles, policy = _resolve_settings(options)
    if roles != DEFAULT_ROLES and "roles" not in accepted_params:
        raise ValueError(
            f"{options.name} reads the standard columns and does not take column roles"
        )
    query_kwargs = {"out_dir": options.output, "policy": policy, "roles": roles}
    for option, definition in _QUERY_OPTIONS.items():
        if value := getattr(options, definition["dest"]):
            if definition["dest"] not in accepted_params:
                raise ValueError(f"{options.name} does not take {option}")
            query_kwargs[definition["dest"]] = value
    return {
        name: value for name, value in query_kwargs.items() if name in accepted_params
    }


def _resolve_settings(options: argparse.Namespace) -> tuple[ColumnRoles, Policy]:
    return (
        load_settings(options.settings)
        if options.settings
        else (DEFAULT_ROLES, DEFAULT_POLICY)
    )


def _show_sorted(df: DataFrame, n_rows: int | None = None) -> None:
    df.orderBy(*df.columns).show(n_rows or df.count(), truncate=False)


def _list(_options: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:32}{inspect.getdoc(query)}")
