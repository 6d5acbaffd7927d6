"""Run the jobs from a shell or a scheduler."""

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from spendmart.jobs import discover_batch_jobs
from spendmart.mart.compaction import TARGET_FILE_BYTES
from spendmart.mart.dimensions import Batch
from spendmart.mart.load import CalendarGrowth, LoadPolicy, Unfit
from spendmart.mart.star import Mart
from spendmart.mart.validation import BatchRefused
from spendmart.plans.publishing import publish_workload
from spendmart.plans.upkeep import restate_and_compare
from spendmart.plans.warehouse import mart_load
from spendmart.session import build_session
from spendmart.sources.dumps import ingest_dump
from spendmart.sources.scratch import discard_scratch
from spendmart.sources.tables import SCHEMAS, Source, catalog_source, read_table
from spendmart.sources.views import PAYMENTS
from spendmart.streaming.inbox import read_inbox
from spendmart.streaming.mart_feed import stream_to_mart

EXIT_REFUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _list:
        _list()
        return 0
    if arguments.command is _run:
        try:
            arguments.options = parse_job_options(
                discover_batch_jobs()[arguments.job], arguments.set
            )
        except (ValueError, ArithmeticError, SyntaxError) as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendmart").setLevel(logging.INFO)
    try:
        arguments.command(
            build_session(arguments.master, dict(arguments.conf)), arguments
        )
    except BatchRefused as refusal:
        print(refusal, file=sys.stderr)
        return EXIT_REFUSED
    finally:
        discard_scratch()
    return 0


def parse_job_options(
    job: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Turn ``(name, text)`` pairs into keyword arguments for a job, each of the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    readers = {
        type(None): str,
        date: date.fromisoformat,
        tuple: lambda text: ast.literal_eval(f"({text},)"),
    }
    options = {}
    for name, text in assignments:
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        kind = type(defaults[name])
        options[name] = readers.get(kind, kind)(text)
    return options


def _list() -> None:
    """List the batch jobs."""
    for name, job in discover_batch_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a batch job, and write its result as Parquet or show its first rows."""
    result = discover_batch_jobs()[arguments.job](
        spark, _resolve_source(spark, arguments), **arguments.options
    )
    if arguments.explain:
        result.explain("formatted")
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Land a CSV dump as a new table of the source folder."""
    landed = ingest_dump(
        spark, arguments.dump, arguments.table, arguments.source, arguments.multi_line
    )
    print(f"{landed.count()} rows landed")


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the source into the mart, refresh the summary and show the row counts."""
    policy = LoadPolicy(Unfit(arguments.unfit), CalendarGrowth(arguments.calendar))
    mart_load(
        spark,
        _resolve_source(spark, arguments),
        arguments.mart,
        arguments.namespace,
        policy,
        arguments.name,
    ).show()


def _pay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the source's payment orders into the mart's payment fact."""
    _open_mart(spark, arguments).load_payments(
        read_table(spark, _resolve_source(spark, arguments), PAYMENTS)
    )


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Correct, remove and add facts so that the mart follows a full extract, and show how many of each."""
    extract = Batch.read(spark, _resolve_source(spark, arguments))
    restate_and_compare(_open_mart(spark, arguments), extract).groupBy(
        "acao"
    ).count().show()


def _replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Repair the quarantined commitments, load those that now fit, and count the rest."""
    mart = _open_mart(spark, arguments)
    mart.replay_quarantine()
    print(f"{mart.pending_rejects().count()} commitments still pending")


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the mart and run the retail reports on catalog tables, and publish all of them by name."""
    publish_workload(
        spark, dict(arguments.table), arguments.namespace or "dm", arguments.mart
    ).show()


def _feed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the commitments that have arrived in an inbox into the mart."""
    commitments = read_inbox(spark, arguments.inbox, "empenhos")
    registry = read_table(spark, _resolve_source(spark, arguments), "unidade_gestora")
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    writer = stream_to_mart(
        commitments, registry, _open_mart(spark, arguments), arguments.checkpoint
    )
    writer.trigger(**trigger).start().awaitTermination()


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh the mart's monthly summary and show the row counts."""
    mart = _open_mart(spark, arguments)
    mart.refresh_summary()
    mart.audit().show()


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the small files that many loads have left, and list the folders and files that are no longer in use."""
    mart = _open_mart(spark, arguments)
    mart.compact(arguments.file_bytes)
    print(*mart.store.unused_folders(), sep="\n")


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    return arguments.source or catalog_source(spark, *arguments.catalog)


def _open_mart(spark: SparkSession, arguments: argparse.Namespace) -> Mart:
    return Mart(spark, arguments.mart, arguments.namespace)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="spendmart", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    source = argparse.ArgumentParser(add_help=False)
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    either.add_argument(
        "--catalog",
        nargs="+",
        metavar="NAMESPACE",
        help="namespaces to search for the source tables",
    )
    mart = argparse.ArgumentParser(add_help=False)
    mart.add_argument("--mart", required=True, help="folder of the mart")
    mart.add_argument(
        "--namespace", help="catalog namespace in which to keep the mart's tables"
    )

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=action)
        return added

    command(_list)

    run = command(_run, source)
    run.add_argument(
        "job",
        choices=discover_batch_jobs(),
        metavar="JOB",
        help="a name from the list command",
    )
    run.add_argument("--set", help="an option of the job", **assignments)
    run.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of the job's last step first",
    )
    run.add_argument("--output", help="new folder for the result")

    land = command(_land)
    land.add_argument(
        "--source", required=True, help="source folder to land the table in"
    )
    land.add_argument(
        "--multi-line",
        action="store_true",
        help="values hold raw line breaks and backslashes",
    )
    land.add_argument("--dump", required=True, help="CSV file or folder of CSV files")
    land.add_argument("--table", required=True, choices=SCHEMAS)

    load = command(_load, source, mart)
    load.add_argument(
        "--unfit", choices=[way.value for way in Unfit], default=Unfit.SET_ASIDE.value
    )
    growths = [way.value for way in CalendarGrowth]
    load.add_argument(
        "--calendar", choices=growths, default=CalendarGrowth.ISSUE_YEARS.value
    )
    load.add_argument(
        "--name",
        help="name of this delivery; a failed load resumes when run again under it",
    )

    feed = command(_feed, source, mart)
    feed.add_argument(
        "--inbox",
        required=True,
        help="folder into which Parquet files of commitments are moved",
    )
    feed.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    feed.add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )

    command(_pay, source, mart)
    command(_restate, source, mart)
    command(_replay, mart)
    command(_refresh, mart)
    command(_compact, mart).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="file size to aim for"
    )
    command(_publish, mart).add_argument(
        "--table", help="a source table and its catalog name", **assignments
    )
    return parser
