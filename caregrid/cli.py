"""Command-line interface. Options are derived from the function signatures in :mod:`caregrid.commands`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from caregrid import commands
from caregrid.catalog import QUERIES
from caregrid.defaults import MAX_PAGE_SIZE
from caregrid.session import build_session
from caregrid.sources.jdbc import Database
from caregrid.streaming.jobs import STREAM_JOBS

COMMANDS = (
    commands.extract,
    commands.stage,
    commands.load_database,
    commands.merge,
    commands.merge_database,
    commands.load_pages,
    commands.backfill,
    commands.refresh,
    commands.locate,
    commands.publish,
    commands.export_database,
    commands.import_database,
    commands.search,
    commands.find,
    commands.near,
    commands.stream,
    commands.query,
    commands.sql,
    commands.history,
    commands.rejects,
)

# argparse settings for each parameter. An argument is required unless the command function defines a default.
POSITIONAL = {
    "job": {"choices": STREAM_JOBS, "help": "which streaming job to run"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query that the list command shows",
    },
    "statement": {"help": "a Spark SQL query"},
    "table": {"help": "the folder of a published table, such as LAKE/silver"},
}
OPTIONS = {
    "address": {"help": "location of the staged addresses"},
    "address_table": {"help": "the database's staged addresses (default: %(default)s)"},
    "areas": {"help": "location of the postal areas"},
    "as_json": {
        "action": "store_true",
        "help": "write one response document per request",
    },
    "by_line": {
        "action": "store_true",
        "help": "the files hold one record per line, so large ones can be divided",
    },
    "code": {"help": "taxonomy code of the primary specialty (default: %(default)s)"},
    "directory": {"help": "location of the silver directory"},
    "files": {
        "nargs": "+",
        "help": "JSON files, folders or patterns, or the output folder of extract",
    },
    "geocodes": {"help": "location of the geocoder's answers"},
    "hash_encoding": {
        "choices": ("UTF-8", "UTF-16LE"),
        "help": "UTF-16LE matches the hashes that SQL Server makes",
    },
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "json_files": {
        "help": "read the input from the JSON files arriving in this folder"
    },
    "kafka": {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "read the input from a Kafka topic",
    },
    "lake": {"help": "folder of the raw, staged, bronze and silver tables"},
    "lat": {"type": float, "help": "latitude in degrees"},
    "limit": {"type": int, "help": "rows on the page (default: %(default)s)"},
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "UTC time that stamps and identifies this load",
    },
    "lon": {"type": float, "help": "longitude in degrees"},
    "offset": {"type": int, "help": "rows to skip (default: %(default)s)"},
    "output": {"help": "folder to write to"},
    "pages": {"help": "location of the landed registry pages"},
    "quarantine": {"help": "folder for the rows that do not fit the database"},
    "radius": {"type": float, "help": "miles (default: %(default)s)"},
    "records": {"help": "location of the registry's bulk records"},
    "requests": {"help": "location of the search requests"},
    "silver_table": {"help": "the database's directory (default: %(default)s)"},
    "start_from": {
        "help": "location of an existing directory with which a new lake begins"
    },
    "states": {"nargs": "+", "help": "the served states (default: %(default)s)"},
    "strict": {
        "action": "store_true",
        "help": "change nothing if any row is faulty or any key repeats",
    },
    "tables": {"help": "folder of the input tables, each called <name>.parquet"},
    "taxonomy": {"help": "location of the staged specialties"},
    "taxonomy_table": {
        "help": "the database's staged specialties (default: %(default)s)"
    },
    "text": {"help": "what to look for in names and addresses"},
    "unchecked": {
        "action": "store_true",
        "help": "copy the rows as they are into a table without key or checks",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "leave out deliveries after this UTC time",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. It stores the selected function in ``command`` (None for ``list``)."""
    parser = argparse.ArgumentParser(
        "caregrid", description="Build, audit and search a provider directory."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name in POSITIONAL:
                subparser.add_argument(name, **POSITIONAL[name])
            elif name == "database":
                subparser.add_argument(
                    "--url", required=True, help="JDBC address of the database"
                )
                subparser.add_argument("--user", help="database user")
                subparser.add_argument(
                    "--password-file",
                    type=Path,
                    help="local file that holds the user's password",
                )
                subparser.add_argument(
                    "--connections",
                    type=int,
                    default=Database.connections,
                    help="how many at once",
                )
            elif name != "spark":
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=parameter.default, **OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active SparkSession, creating one if needed, and print its report."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return

    spark = SparkSession.getActiveSession() or build_session()
    if "url" in args:
        args["database"] = _build_database(
            spark, *map(args.pop, ("url", "user", "password_file", "connections"))
        )
    try:
        report_df = command(spark, **args)
    except commands.LoadRefused as exc:
        raise SystemExit(f"nothing was loaded: {exc}") from None
    if report_df is not None:
        report_df.show(MAX_PAGE_SIZE, truncate=False)


def _build_database(
    spark: SparkSession,
    url: str,
    user: str | None,
    password_file: Path | None,
    connections: int,
) -> Database:
    # Read the password from a file to keep it out of process lists and job histories.
    properties = {
        "user": user,
        "password": password_file and password_file.read_text().rstrip("\r\n"),
    }
    return Database(
        spark,
        url,
        {name: value for name, value in properties.items() if value is not None},
        connections,
    )
