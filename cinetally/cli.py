"""Movie ratings from daily vote files, and actor rankings from film credits."""

from __future__ import annotations

import csv
import inspect
import logging
import re
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs.actors import top_actors_from_files
from cinetally.jobs.publishing import RatingsTable
from cinetally.jobs.ratings import RatingsJob
from cinetally.jobs.side_tables import Quarantine
from cinetally.operators.credits import RankingRules
from cinetally.operators.queries import (
    PredicateError,
    rating_sort_order,
    filter_by_predicate,
)
from cinetally.plans import actors, audience, estimates, quality, ratings, storage
from cinetally.session import get_or_create_session
from cinetally.sources.header_csv import read_header_csv
from cinetally.sources.json_output import to_json_array_lines, write_json_array
from cinetally.sources.tables import read_lookup
from cinetally.sources.vote_files import stream_vote_lines
from cinetally.store.scratch import remove_scratch
from cinetally.streaming.ratings import VoteIngest
from cinetally.timing import Stopwatch

CommandHandler = Callable[[SparkSession, Namespace], None]
Report = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    with get_or_create_session(dict(args.conf)) as spark:
        try:
            return run(spark, args)
        finally:
            remove_scratch(spark)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command and log its duration. Return exit code 2 for invalid arguments."""
    try:
        with Stopwatch().measure(f"the {args.command} command"):
            args.handler(spark, args)
    except (PredicateError, FileNotFoundError, AnalysisException) as error:
        print(f"cinetally: {error}", file=sys.stderr)
        return 2
    return 0


def _ratings(spark: SparkSession, args: Namespace) -> None:
    """Load, refresh, publish and query in one go."""
    job = RatingsJob(spark, args.store, args.incremental, args.buckets)
    job.run(args.votes, args.lookup, args.days, args.separator)
    _query(spark, args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Add or replace days in the stored history."""
    history = RatingsJob(spark, args.store).history
    load = history.resume_load if args.resume else history.load_files
    print("loaded:", " ".join(load(args.votes, args.days, args.separator)) or "nothing")
    if args.quarantine:
        Quarantine(spark, args.quarantine).check_files(
            args.votes, args.days, args.separator
        )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Load the day folders that are new or were rewritten, and publish if any were."""
    job = RatingsJob(spark, args.store, args.incremental, args.buckets)
    lookup_df = read_lookup(spark, args.lookup) if args.lookup else None
    _write_output(
        job.sync(args.votes, lookup_df, args.days, args.separator).orderBy("day_label"),
        args,
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that no kept version or pending refresh needs, one per line, for deletion."""
    for folder in RatingsJob(spark, args.store).release(args.keep):
        print(folder)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase accounts, and print the superseded folders that must be deleted to complete that."""
    for folder in RatingsJob(spark, args.store).erase(
        read_header_csv(spark, args.accounts)
    ):
        print(folder)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append new vote files to the stored history, each exactly once."""
    lines_df = stream_vote_lines(spark, args.votes, args.files_per_batch)
    VoteIngest(spark, args.store, args.separator).start(
        lines_df, args.interval
    ).awaitTermination()


def _days(spark: SparkSession, args: Namespace) -> None:
    """List the stored days with their votes."""
    _write_output(
        RatingsJob(spark, args.store).history.summary().orderBy("day_label"), args
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored averages up to date, without publishing them."""
    RatingsJob(spark, args.store, args.incremental, args.buckets).refresh()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Show the refreshed averages, or a new lookup, to queries."""
    lookup_df = read_lookup(spark, args.lookup) if args.lookup else None
    RatingsJob(spark, args.store).publish(lookup_df)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL predicate from the published ratings, best-rated first."""
    table = RatingsTable(spark, args.store)
    if table.publications.version() == 0:
        raise FileNotFoundError(f"no ratings have been published in {args.store}")
    filtered_df = filter_by_predicate(table.published(), args.predicate)
    if not args.json:
        _write_output(filtered_df.orderBy(rating_sort_order()), args)
    elif args.output:
        write_json_array(filtered_df, rating_sort_order(), args.output)
    else:
        for row in to_json_array_lines(
            filtered_df, rating_sort_order()
        ).toLocalIterator():
            print(row.line)


def _actors(spark: SparkSession, args: Namespace) -> None:
    """Rank the actors of each gender code by the mean budget of their films."""
    rules = RankingRules(
        **{rule.name: getattr(args, rule.name) for rule in fields(RankingRules)}
    )
    _write_output(top_actors_from_files(spark, args.films, args.credits, rules), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    _write_output(get_reports()[args.name](spark, args.tables), args)


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.explain:
        df.explain("formatted")
    if args.output:
        df.write.parquet(args.output)
    else:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(
            (df if args.rows is None else df.limit(args.rows)).toLocalIterator()
        )


def get_reports() -> dict[str, Report]:
    """Return the built-in reports in :mod:`cinetally.plans`, keyed by name."""
    return {
        name: function
        for module in (ratings, storage, quality, actors, audience, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    store, votes, days, refresh, output, query = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument("--store", required=True, help="folder of the job's tables")
    votes.add_argument(
        "--votes", required=True, help="folder with one subfolder per day"
    )
    votes.add_argument(
        "--separator", default=",", type=_separator, help="a character, or 'tab'"
    )
    days.add_argument(
        "--days",
        default=".*",
        type=_pattern,
        help="regular expression for whole day labels",
    )
    refresh.add_argument(
        "--incremental", action="store_true", help="read only changed days"
    )
    refresh.add_argument(
        "--buckets", type=int, help="buckets that the incremental state starts with"
    )
    output.add_argument(
        "--output", help="new folder for the whole result, instead of printing"
    )
    output.add_argument(
        "--rows", type=int, help="print only so many rows, instead of all"
    )
    output.add_argument("--explain", action="store_true", help="print the plan first")
    query.add_argument(
        "predicate", nargs="?", default="true", help="one SQL expression"
    )
    query.add_argument(
        "--json", action="store_true", help="give all rows as one JSON array"
    )
    return store, votes, days, refresh, output, query


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``handler`` to the function that runs it."""
    store, votes, days, refresh, output, query = _build_parent_parsers()
    parser = ArgumentParser(prog="cinetally", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: CommandHandler, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        return subparser

    ratings_parser = add_command(
        "ratings", _ratings, store, votes, days, refresh, query, output
    )
    ratings_parser.add_argument(
        "--lookup", required=True, help="header CSV with id, title and runtime"
    )

    load_parser = add_command("load", _load, store, votes, days)
    load_parser.add_argument(
        "--resume", action="store_true", help="commit day by day, skipping held days"
    )
    load_parser.add_argument(
        "--quarantine", help="folder of a table for the malformed lines"
    )

    sync_parser = add_command("sync", _sync, store, votes, days, refresh, output)
    sync_parser.add_argument(
        "--lookup", help="header CSV; by default the last published lookup"
    )
    release_parser = add_command("release", _release, store)
    release_parser.add_argument(
        "--keep",
        type=_positive,
        default=2,
        help="versions to keep; default: %(default)s",
    )
    erase_parser = add_command("erase", _erase, store)
    erase_parser.add_argument(
        "--accounts", required=True, help="header CSV with user_id"
    )

    ingest_parser = add_command("ingest", _ingest, store, votes)
    ingest_parser.add_argument(
        "--interval", help="keep running with this pause, such as '1 minute'"
    )
    ingest_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take at once"
    )

    add_command("days", _days, store, output)
    add_command("refresh", _refresh, store, refresh)
    publish_parser = add_command("publish", _publish, store)
    publish_parser.add_argument(
        "--lookup", help="header CSV; by default the last published lookup"
    )
    add_command("query", _query, store, query, output)

    actors_parser = add_command("actors", _actors, output)
    actors_parser.add_argument(
        "--films", required=True, help="header CSV with id and budget"
    )
    actors_parser.add_argument(
        "--credits", required=True, help="header CSV with movie_id, title, cast"
    )
    for rule in fields(RankingRules):
        option = "--" + rule.name.replace("_", "-")
        actors_parser.add_argument(
            option, type=int, default=rule.default, help="default: %(default)s"
        )

    report_parser = add_command("report", _report, output)
    report_parser.add_argument(
        "name", choices=sorted(get_reports()), metavar="name", help="%(choices)s"
    )
    report_parser.add_argument(
        "--tables", required=True, help="folder with one Parquet file per table"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not at least 1")
    return int(text)


def _pattern(text: str) -> str:
    try:
        return re.compile(text).pattern
    except re.error as error:
        raise ArgumentTypeError(
            f"{text!r} is no regular expression: {error}"
        ) from error


def _separator(text: str) -> str:
    if text != "tab" and len(text) != 1:
        raise ArgumentTypeError(f"{text!r} is neither one character nor 'tab'")
    return "\t" if text == "tab" else text
