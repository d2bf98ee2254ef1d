"""The command line: one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankshelf.dump.rendering import export_dump
from rankshelf.plans import dump_reports, load, merge, questions
from rankshelf.plans.staging import StagingArea
from rankshelf.queries import discover_queries
from rankshelf.schemas import CATALOG_KEYS, SCHEMAS
from rankshelf.session import build_session
from rankshelf.sources.catalog import Catalog
from rankshelf.sources.dump_files import scan_lines
from rankshelf.sources.report_files import FORMATS, write_report
from rankshelf.streaming import records, reviews
from rankshelf.streaming.feeds import read_feed

# Each streaming job with its feed and the stored tables that it needs.
STREAMS = {
    "ingest-reviews": (reviews.ingest_reviews, "review_feed", []),
    "daily-rating": (reviews.maintain_daily_rating, "review_feed", []),
    "yearly-rating": (reviews.maintain_yearly_rating, "review_feed", ["reviews"]),
    "helpful-reviews": (reviews.maintain_helpful_reviews, "review_feed", []),
    "group-windows": (reviews.maintain_group_windows, "review_feed", ["products"]),
    "sessions": (reviews.maintain_sessions, "review_feed", []),
    "upsert-products": (records.upsert_products, "record_feed", ["products"]),
    "best-sellers": (records.maintain_best_sellers, "record_feed", []),
    "better-selling": (records.emit_better_selling, "record_feed", ["products"]),
}

# The parameters that some ready-made queries have, with their options.
QUERY_OPTIONS = {"asins": "--asin", "group": "--group", "k": "--k"}


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard reports of a text dump; a rerun completes what a stopped run left."""
    names = args.report or list(dump_reports.REPORTS)
    dump_reports.run_reports(spark, args.input, args.output, args.asin, names).show(
        truncate=False
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a text dump into the four catalog tables."""
    load.load_catalog(spark, args.input, args.output)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dump files that have not been staged yet."""
    print(
        f"Loaded {StagingArea(spark, args.output).load(args.input, args.max_files)} files"
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the dump lines that break the record format, and count them per problem."""
    _, counts = load.validate_dump(scan_lines(spark, args.input), args.output)
    counts.show(truncate=False)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a newer text dump into a stored catalog."""
    merge.merge_dump(
        Catalog(spark, args.data), scan_lines(spark, args.input), args.output
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a newer text dump into a copy of a stored catalog, and count the answers that change."""
    changes = questions.refresh_catalog(
        Catalog(spark, args.data), scan_lines(spark, args.input), args.output
    )
    changes.groupBy("report", "change").count().orderBy("report", "change").show(
        truncate=False
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a stored catalog as dump text files."""
    export_dump(*Catalog(spark, args.data).tables(*CATALOG_KEYS), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current from the feed files that arrive in a folder."""
    job, feed, stored = STREAMS[args.job]
    if stored and not args.data:
        raise SystemExit(
            f"{args.job} needs --data, a folder with the table {stored[0]}"
        )
    tables = Catalog(spark, args.data).tables(*stored) if stored else []
    job(
        read_feed(spark, feed, args.input), *tables, args.output, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    query = discover_queries()[args.name]
    options = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} takes no {' or '.join(sorted(QUERY_OPTIONS[name] for name in unknown))}"
        )
    _output_result(query(spark, args.data, **options), args)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the five catalog questions for the chosen products and groups, or for all if none is chosen."""
    asins, groups = args.asins, args.groups
    if args.asin_file:
        asins = spark.read.text(args.asin_file).toDF("asin")
    if asins is not None or groups is not None:
        asins = [] if asins is None else asins
        groups = groups or []
    answers = questions.answer_questions(
        Catalog(spark, args.data), asins, groups, args.k, args.form
    )
    _output_result(
        answers if args.output else answers.orderBy("subject", "report", "entry"), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the stored tables."""
    Catalog(spark, args.data).create_views(*args.tables)
    _output_result(spark.sql(args.statement, args=dict(args.param)), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        print(write_report(result, args.output, args.format))
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankshelf", description="Product catalog and review analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    jobs = [
        command(run)
        for run in (_load, _validate, _reports, _stage, _merge, _refresh, _stream)
    ]
    *_, reports, stage, merger, refresh, stream = jobs
    for job in jobs:
        job.add_argument(
            "--input",
            required=True,
            help="the feed folder" if job is stream else "a dump file or folder",
        )
        job.add_argument("--output", required=True, help="the folder to write under")
    reports.add_argument(
        "--asin", nargs="+", help="the products to report on; all by default"
    )
    reports.add_argument(
        "--report", nargs="+", choices=list(dump_reports.REPORTS), help="all by default"
    )
    stage.add_argument("--max-files", type=int, help="stop after this many files")
    merger.add_argument(
        "--data", required=True, help="the stored catalog; may be the same as --output"
    )
    refresh.add_argument(
        "--data", required=True, help="the stored catalog, which stays as it is"
    )
    stream.add_argument("job", choices=list(STREAMS))
    stream.add_argument("--data", help="the stored catalog, for jobs that use it")
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )

    export = command(_export)
    export.add_argument("--data", required=True, help="the stored catalog")
    export.add_argument("--output", required=True, help="the folder for the text files")

    ask = command(_ask)
    query = command(_query)
    sql = command(_sql)
    keys = ask.add_mutually_exclusive_group()
    keys.add_argument(
        "--asin", nargs="+", dest="asins", help="the products to ask about"
    )
    keys.add_argument("--asin-file", help="a text file with one product key per line")
    ask.add_argument(
        "--group",
        nargs="+",
        dest="groups",
        help="the groups to ask about, each by its first word",
    )
    ask.add_argument(
        "--k",
        type=int,
        help="the length of each list; five reviews and ten products by default",
    )
    ask.add_argument(
        "--form",
        choices=questions.FORMS,
        default="direct",
        help="both give the same rows",
    )
    query.add_argument(
        "--asin",
        nargs="+",
        dest="asins",
        help="only these products, for queries per product",
    )
    query.add_argument("--group", help="the product group, for queries on one group")
    query.add_argument("--k", type=int, help="the length of each list, for rankings")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--tables",
        nargs="+",
        choices=list(SCHEMAS),
        default=list(CATALOG_KEYS),
        help="views to create",
    )
    sql.add_argument(
        "--param",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TEXT"),
        help="value of :NAME",
    )
    for question in (ask, query, sql):
        question.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        question.add_argument(
            "--output",
            help="write the whole result here instead of showing its first rows",
        )
        question.add_argument("--format", choices=FORMATS, default="parquet")
        question.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, in ``spark`` or else in a session with the library's settings."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return
    try:
        args.run(spark or build_session(args.master, dict(args.conf)), args)
    except FileNotFoundError as missing:
        raise SystemExit(str(missing)) from missing
