"""Command-line interface for the batch jobs: ``python -m nearkin <job> --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from nearkin.filesystem import folder_name, validate_filesystem
from nearkin.functions.days import as_day
from nearkin.jobs import (
    account_updates,
    article_updates,
    articles,
    loading,
    moderation,
    names,
    purge,
    repost_tables,
)
from nearkin.jobs.nightly_names import run_nightly_names
from nearkin.jobs.nightly_purge import (
    has_nightly_run,
    purge_nightly_tables,
    exclude_closed_accounts,
)
from nearkin.jobs.nightly_reposts import run_nightly_reposts
from nearkin.models.review_queue import publish_review_queue
from nearkin.queries import inputs, models
from nearkin.queries.index import QUERIES
from nearkin.rules import ArticleRules, NameRules
from nearkin.session import build_session
from nearkin.sources import lines
from nearkin.sources.catalog import SCHEMAS, read_table
from nearkin.sources.store import Store
from nearkin.sources.tables import write_table

Job = Callable[[SparkSession, argparse.Namespace], None]

OPTIONS = {
    "--output": {"required": True, "help": "folder to publish under"},
    "--run-id": {
        "required": True,
        "type": folder_name,
        "help": "names the run; use it again to redo or resume it",
    },
    "--run-day": {"required": True, "type": as_day, "help": "yyyyMMdd or yyyy-MM-dd"},
    "--first-day": {"required": True, "type": as_day, "help": "first day of the range"},
    "--last-day": {
        "required": True,
        "type": as_day,
        "help": "last day of the range, included",
    },
    "--held-out-from": {
        "required": True,
        "type": as_day,
        "help": "reviews from this day on are not learned from",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if any line is corrupt",
    },
    "--skip-closed": {
        "action": "store_true",
        "help": "leave out the deliveries of accounts that are now closed",
    },
    "--name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def match_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish look-alike nicknames from an account export, plus the prefixes that are too common to compare."""
    names.run_name_job(spark, args.input, args.output, args.run_id, args.rules)


def top_blocks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the 50 most common nickname prefixes in an account export."""
    names.publish_top_blocks(
        names.read_members(spark, args.input, args.rules),
        args.output,
        args.run_id,
        args.rules,
    )


def check_window(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the status of the daily fingerprint directories that a run would read."""
    window = articles.read_window(spark, args.input, args.run_day, args.rules)
    articles.check_window(window, args.run_day, args.rules).orderBy("folder_day").show(
        args.rules.lookback_days + 1
    )


def match_articles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one day's near-duplicate articles from the daily fingerprint directories."""
    articles.run_article_job(
        spark, args.input, args.output, args.run_day, args.run_id, args.rules
    )


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match articles from the daily fingerprint directories for each unfinished day in a date range."""
    articles.catch_up(
        spark, args.input, args.output, args.first_day, args.last_day, args.rules
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill matches for a date range in a single join over a Parquet table of fingerprint deliveries."""
    deliveries = spark.read.schema(SCHEMAS["fingerprints"]).parquet(args.input)
    articles.backfill(
        deliveries, args.output, args.first_day, args.last_day, args.rules
    )


def load_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an account export into a typed table, quarantining invalid records."""
    loading.load_account_lines(lines.read_lines(spark, args.input), args.output)


def load_fingerprints(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all daily fingerprint directories into a typed table, quarantining invalid records."""
    loading.load_fingerprint_lines(
        lines.read_daily_folders(spark, args.input), args.output, args.strict
    )


def build_repost_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the eight repost tables from a Parquet table of posts."""
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(args.input)
    repost_tables.build_repost_tables(posts, args.output, args.run_id, args.rules)


def merge_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the input change feed into the accounts table, initializing it from the snapshot on the first run."""
    store = Store(spark, args.output)
    if not store.latest.version:
        account_updates.store_accounts(store, read_table(spark, args.input, "accounts"))
    account_updates.merge_changes(
        store, read_table(spark, args.input, "nickname_changes")
    )


def merge_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the input deliveries into the stored pairs, flagging those before the run date as late."""
    store = Store(spark, args.output, rules=args.rules)
    deliveries = read_table(spark, args.input, "fingerprints")
    article_updates.merge_pairs(
        store, deliveries, args.run_day if store.latest.version else None, args.rules
    )


def roll_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Advance the stored band index to the run date using the input deliveries."""
    store = Store(spark, args.output, rules=args.rules)
    deliveries = read_table(spark, args.input, "fingerprints")
    article_updates.update_band_index(store, deliveries, args.run_day, args.rules)


def nightly_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update stored accounts, look-alike pairs and clusters through the run date, and record membership changes."""
    snapshot, change_feed = (
        read_table(spark, args.input, table)
        for table in ("accounts", "nickname_changes")
    )
    run_nightly_names(snapshot, change_feed, args.output, args.run_day, args.rules)


def nightly_reposts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update stored articles, pairs, rollups and the band index through the run date, and print the changes."""
    deliveries = read_table(spark, args.input, "fingerprints")
    if args.skip_closed:
        deliveries = exclude_closed_accounts(
            deliveries, read_table(spark, args.input, "nickname_changes")
        )
    run_nightly_reposts(deliveries, args.output, args.run_day, args.rules).show()


def purge_closed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge closed accounts from the nightly tables or the history (built if needed). Fail if any rows remain."""
    store = Store(spark, args.output, rules=args.rules)
    if not store.latest.version:
        purge.store_history(
            store, read_table(spark, args.input, "fingerprints"), args.rules
        )
    purge_fn = (
        purge_nightly_tables if has_nightly_run(store) else purge.purge_closed_accounts
    )
    purge_fn(store, read_table(spark, args.input, "nickname_changes"))
    if remaining_paths := purge.files_to_erase(store):
        print(*remaining_paths, sep="\n")
        raise SystemExit(
            "The purge is unfinished: remove these folders of earlier runs, then run it again."
        )


def publish_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the input articles as a feed with near-duplicates removed, along with the suppressed articles."""
    moderation.publish_feed(
        read_table(spark, args.input, "fingerprints"), args.output, args.rules
    )


def review_evidence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each input account review with the evidence available as of the review time."""
    reviews, deliveries = (
        read_table(spark, args.input, table)
        for table in ("account_reviews", "fingerprints")
    )
    moderation.publish_review_evidence(reviews, deliveries, args.output, args.rules)


def train_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the impersonation model on the input reviews and save it with its holdout metrics."""
    models.name_pair_classifier(spark, args.input, args.held_out_from, args.output)


def train_abuse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the abuse model on the input reviews and save it with its holdout metrics."""
    models.account_abuse_model(spark, args.input, args.held_out_from, args.output)


def queue_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score look-alike pairs from the input with the saved impersonation model and publish the review queue."""
    reviews = read_table(spark, args.input, "name_pair_reviews")
    publish_review_queue(
        inputs.name_pairs(spark, args.input), reviews, args.held_out_from, args.output
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the input tables. Write the result to NAME and other outputs to published/NAME."""
    query_fn = QUERIES[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    options = (
        {"output_dir": f"{args.output}/published/{args.name}"}
        if accepts_output_dir
        else {}
    )
    write_table(query_fn(spark, args.input, **options), args.output, args.name)


JOBS: dict[Job, tuple[type | None, list[str]]] = {
    match_names: (NameRules, ["--output", "--run-id"]),
    top_blocks: (NameRules, ["--output", "--run-id"]),
    check_window: (ArticleRules, ["--run-day"]),
    match_articles: (ArticleRules, ["--output", "--run-day", "--run-id"]),
    catch_up: (ArticleRules, ["--output", "--first-day", "--last-day"]),
    backfill: (ArticleRules, ["--output", "--first-day", "--last-day"]),
    load_accounts: (None, ["--output"]),
    load_fingerprints: (None, ["--output", "--strict"]),
    build_repost_tables: (ArticleRules, ["--output", "--run-id"]),
    merge_accounts: (None, ["--output"]),
    merge_pairs: (ArticleRules, ["--output", "--run-day"]),
    roll_index: (ArticleRules, ["--output", "--run-day"]),
    nightly_names: (NameRules, ["--output", "--run-day"]),
    nightly_reposts: (ArticleRules, ["--output", "--run-day", "--skip-closed"]),
    purge_closed: (ArticleRules, ["--output"]),
    publish_feed: (ArticleRules, ["--output"]),
    review_evidence: (ArticleRules, ["--output"]),
    train_names: (None, ["--output", "--held-out-from"]),
    train_abuse: (None, ["--output", "--held-out-from"]),
    queue_names: (None, ["--output", "--held-out-from"]),
    query: (None, ["--output", "--name"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per field of the job's rules."""
    parser = argparse.ArgumentParser(
        prog="nearkin",
        description="Find look-alike account names and reposted articles.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, (rules_type, options) in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, rules_type=rules_type)
        subparser.add_argument("--input", required=True, help="folder to read")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        for rule in fields(rules_type) if rules_type else ():
            option_kwargs = (
                {"nargs": "*"} if isinstance(rule.default, tuple) else {"type": int}
            )
            option = f"--{rule.name.replace('_', '-')}"
            subparser.add_argument(
                option,
                default=rule.default,
                help="default: %(default)s",
                **option_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, then start Spark and run the job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.rules_type:
        try:
            args.rules = args.rules_type(
                **{
                    rule.name: getattr(args, rule.name)
                    for rule in fields(args.rules_type)
                }
            )
        except ValueError as error:
            parser.error(str(error))
    spark = build_session(f"nearkin {args.job.__name__}")
    if "output" in args:
        validate_filesystem(spark, args.output)
    args.job(spark, args)
