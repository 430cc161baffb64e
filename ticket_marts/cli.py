"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ticket_marts.catalog import named_queries
from ticket_marts.defaults import CALENDAR_DAYS
from ticket_marts.helpdesk import open_helpdesk
from ticket_marts.learning.tickets import MODELS
from ticket_marts.models.calendar import write_calendar_to_inbox, rolling_calendar
from ticket_marts.plans import compaction, rebuild
from ticket_marts.plans.daily import load_and_stage, run_daily
from ticket_marts.plans.database_import import import_database
from ticket_marts.plans.export import export_months
from ticket_marts.plans.incremental import IncrementalMarts
from ticket_marts.plans.ingest import import_history, ingest_all
from ticket_marts.plans.survey_sync import FetchFailed, raise_on_failures, sync_surveys
from ticket_marts.quality.schema_tests import SchemaTestsFailed
from ticket_marts.session import build_session
from ticket_marts.sources.database import Database
from ticket_marts.sources.history import read_holidays
from ticket_marts.sources.survey_service import SurveyService
from ticket_marts.storage import files
from ticket_marts.storage.versioned import superseded_folders
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.streaming.ingest import LiveIngest
from ticket_marts.streaming.jobs import LIVE_TABLES, build_live_table
from ticket_marts.tables import ENTITIES, FACT_TICKETS, MART_TABLES

log = logging.getLogger(__name__)

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_TABLES = {
    table.name: table
    for table in (*(entity.clean for entity in ENTITIES), *MART_TABLES)
}

# argparse settings for each command parameter. Parameters without a default are required.
_OPTIONS = {
    "warehouse": {"help": "location of the warehouse"},
    "data": {"help": "data folder with the inboxes or the raw history"},
    "history": {"help": "folder of raw_<entity>.parquet tables to copy in"},
    "folder": {},
    "output": {"help": "folder to write to"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "time at which open tickets are aged",
    },
    "entity": {"choices": _ENTITIES},
    "entities": {"nargs": "+", "choices": _ENTITIES},
    "end": {"type": date.fromisoformat, "help": "last day of the calendar"},
    "days": {"type": int, "help": "days before the last"},
    "urls": {
        "nargs": "+",
        "help": "addresses of the survey service; later ones count as newer",
    },
    "table_prefix": {
        "help": "what comes before `tickets` in the database's table names"
    },
    "target_bytes": {"type": int, "help": "size of a merged file"},
    "model": {"choices": MODELS},
    "model_dir": {"help": "folder of the saved model"},
    "before": {
        "type": datetime.fromisoformat,
        "help": "learn from tickets created before this",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "score the tickets created from this on",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM"},
    "jdbc_url": {},
    "tables": {"nargs": "+", "choices": _TABLES, "metavar": "TABLE"},
    "job": {"choices": LIVE_TABLES},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "name": {"choices": named_queries(), "metavar": "QUERY"},
}
_COMMANDS: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand, exposing its parameters as options."""
    _COMMANDS.append(function)
    return function


@_command
def daily(
    warehouse: Warehouse, data: str, as_of: datetime, urls: Sequence[str] = ()
) -> None:
    """Ingest, stage and run quality checks, then publish and test the marts."""
    run_daily(
        warehouse,
        data,
        as_of,
        SurveyService.at(warehouse.spark, urls) if urls else None,
    )


@_command
def load(
    warehouse: Warehouse, data: str, as_of: datetime, urls: Sequence[str] = ()
) -> None:
    """Ingest, stage and run quality checks without updating the marts."""
    service = SurveyService.at(warehouse.spark, urls) if urls else None
    load_and_stage(warehouse, data, as_of, service)


@_command
def init(warehouse: Warehouse, history: str | None = None) -> None:
    """Create the warehouse layers and tables if they do not exist."""
    warehouse.create()
    if history:
        import_history(warehouse, history)


@_command
def adopt(warehouse: Warehouse, jdbc_url: str, table_prefix: str = "raw_") -> None:
    """Import raw history from a database, using the same credentials as `publish`."""
    import_database(warehouse, _database(jdbc_url), table_prefix)


@_command
def compact(
    warehouse: Warehouse, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> None:
    """Compact small files in the raw layer and list the replaced files, which can be deleted."""
    compaction.compact_raw_layer(warehouse, target_bytes)
    for file in compaction.list_replaced_files(warehouse).toLocalIterator():
        print(unquote(file.uri))


@_command
def ingest(
    warehouse: Warehouse, data: str, entities: Sequence[str] = tuple(_ENTITIES)
) -> None:
    """Ingest pending source files into the raw layer."""
    ingest_all(warehouse, data, [_ENTITIES[name] for name in dict.fromkeys(entities)])


@_command
def stage(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the staging tables."""
    rebuild.rebuild_staging(warehouse, as_of)


@_command
def check(warehouse: Warehouse) -> None:
    """Run data quality checks on the staging tables."""
    rebuild.report_quality(warehouse)


@_command
def marts(warehouse: Warehouse) -> None:
    """Rebuild the views, dimensions and facts."""
    rebuild.publish_marts(warehouse)


@_command
def verify(warehouse: Warehouse) -> None:
    """Run the schema tests on the marts."""
    rebuild.verify_marts(warehouse)


@_command
def refresh(warehouse: Warehouse, output: str, as_of: datetime) -> None:
    """Refresh the incremental fact tables from the raw layer."""
    IncrementalMarts(warehouse.spark, output).refresh(warehouse.history, as_of)


@_command
def export(
    warehouse: Warehouse, output: str, months: Sequence[str] | None = None
) -> None:
    """Export the ticket fact table by month."""
    export_months(warehouse.read(FACT_TICKETS), output, months)


@_command
def publish(warehouse: Warehouse, jdbc_url: str, tables: Sequence[str]) -> None:
    """Copy tables to a database using TICKET_MARTS_DB_USER and TICKET_MARTS_DB_PASSWORD."""
    for name in tables:
        _database(jdbc_url).replace_table(name, warehouse.read(_TABLES[name]))


@_command
def calendar(
    spark: SparkSession, data: str, end: date, days: int = CALENDAR_DAYS
) -> None:
    """Build a rolling calendar from the data directory's holidays and write it to the inbox."""
    write_calendar_to_inbox(
        rolling_calendar(read_holidays(spark, data), end, days), data
    )


@_command
def fetch(warehouse: Warehouse, urls: Sequence[str]) -> None:
    """Fetch survey responses and load them into the raw layer."""
    raise_on_failures(
        sync_surveys(warehouse, SurveyService.at(warehouse.spark, urls)).failures
    )


@_command
def train(
    spark: SparkSession, model: str, data: str, model_dir: str, before: datetime
) -> None:
    """Train a ticket model, evaluate it on newer tickets and save it to a new directory."""
    MODELS[model].train(open_helpdesk(spark, data), model_dir, before)


@_command
def score(
    spark: SparkSession,
    model: str,
    data: str,
    model_dir: str,
    since: datetime,
    output: str,
) -> None:
    """Score tickets with a saved model and write the predictions to a new Parquet directory."""
    MODELS[model].score(open_helpdesk(spark, data), model_dir, since).write.parquet(
        output
    )


@_command
def watch(
    warehouse: Warehouse, entity: str, folder: str, every: str | None = None
) -> None:
    """Stream files into the raw layer as they land in a directory."""
    job = LiveIngest(warehouse, _ENTITIES[entity], folder)
    job.start(job.arrivals(), every).awaitTermination()


@_command
def stream(warehouse: Warehouse, job: str, every: str | None = None) -> None:
    """Run a streaming job that updates a live table from the raw layer."""
    table, stream_df = build_live_table(warehouse, job)
    table.start(stream_df, every).awaitTermination()


@_command
def superseded(spark: SparkSession, folder: str) -> None:
    """List a streaming or incremental job's superseded table versions, which can be deleted."""
    for table_path in [
        folder,
        *(f"{folder}/{name}" for name in files.list_names(spark, folder)),
    ]:
        for path in superseded_folders(spark, table_path):
            print(path)


@_command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Preview a named query, or write its full result to a new Parquet directory."""
    query_fn = named_queries()[name]
    candidates = {"as_of": as_of, "strict": True}
    params = inspect.signature(query_fn).parameters
    options = {
        key: value for key, value in candidates.items() if value and key in params
    }
    result = query_fn(spark, data, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


@_command
def queries() -> None:
    """List the named queries."""
    for name, function in named_queries().items():
        print(f"{name:32}{_docstring_summary(function)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if schema tests or survey requests failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    sql_name = arguments.pop("sql_name")
    settings = dict(arguments.pop("conf"))
    buckets = arguments.pop("buckets")
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = _get_or_create_session(settings)
    if "warehouse" in arguments:
        location = arguments["warehouse"]
        arguments["warehouse"] = Warehouse(
            _get_or_create_session(settings), location, sql_name, buckets
        )
    try:
        command(**arguments)
    except (SchemaTestsFailed, FetchFailed) as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0


def _database(jdbc_url: str) -> Database:
    user = os.getenv("TICKET_MARTS_DB_USER")
    password = os.getenv("TICKET_MARTS_DB_PASSWORD")
    return Database(jdbc_url, user, password)


def _get_or_create_session(settings: Mapping[str, str]) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=settings)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticket_marts")
    parser.add_argument(
        "--sql-name", help="prefix of the warehouse's databases in the catalog"
    )
    parser.add_argument(
        "--buckets", type=int, help="buckets of the ticket tables in this rebuild"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="SPARK_SETTING=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[name],
                )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
