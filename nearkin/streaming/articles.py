"""Streams that incrementally update article matches and counts from incoming fingerprint deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from nearkin.functions.days import (
    as_day,
    day_literal,
    parse_day,
    add_days_clamped,
    utc_day,
)
from nearkin.functions.hashes import parse_hash
from nearkin.functions.labels import is_ok, add_status_check
from nearkin.jobs.article_updates import ARTICLES, REPEATS, ArticleBatch
from nearkin.operators.articles.fingerprints import (
    ARTICLE_KEY,
    ARTICLE_SCHEMA,
    BUCKET_KEY,
    articles_with_arrival,
    explode_bands,
    valid_deliveries,
    with_status,
)
from nearkin.operators.articles.matching import ARTICLE_PAIR_SCHEMA
from nearkin.operators.articles.screening import group_reports, match_articles_by_hash
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates
from nearkin.rules import ARTICLE_RULES, ArticleRules
from nearkin.sources.catalog import SCHEMAS
from nearkin.sources.store import Transaction, Store
from nearkin.sources.tables import Table, get_partition_values
from nearkin.streaming.batches import create_store_writer, filter_new_rows

LIVE_PAIRS = Table("pairs", ARTICLE_PAIR_SCHEMA, "dt_1")
QUARANTINED_DELIVERIES = Table(
    "set_aside", f"{SCHEMAS['fingerprints']}, status string", "status"
)
DAILY_COUNTS = Table(
    "daily_counts",
    "dt date, account_id string, n_articles bigint, n_repeats bigint",
    "dt",
)
DAILY_BUCKETS = Table(
    "day_buckets", "dt date, band int, band_value int, n_articles bigint", "dt"
)
WARNINGS = Table(
    "warnings",
    "window_end date, band int, band_value int, bucket_size bigint, crowded boolean",
    "window_end",
)
BURSTS = Table(
    "bursts",
    "load_day date, simhash bigint, n_deliveries bigint, first_loaded_at timestamp, last_loaded_at timestamp",
    "load_day",
)
UNCOUNTED_DELIVERIES = Table(
    "uncounted", f"{ARTICLE_SCHEMA}, loaded_at timestamp, load_day date", "load_day"
)
HITS = Table(
    "hits",
    f"reported bigint, {ARTICLE_SCHEMA}, first_loaded_at timestamp, shard int",
    "shard",
)
TALLIES = Table(
    "tallies",
    "report_id bigint, n_articles bigint, n_accounts bigint, first_loaded_at timestamp, shard int",
    "shard",
)


def match_articles(
    deliveries: DataFrame,
    root: str,
    rules: ArticleRules = ARTICLE_RULES,
    max_early_days: int = 1,
    max_late_days: int = 3,
) -> DataStreamWriter:
    """Append each match to ``pairs`` exactly once, as soon as both articles have arrived.

    Deliveries must arrive in ``loaded_at`` order. Invalid rows, and ``untimely`` ones loaded too long before
    or after their ``dt``, are quarantined in ``set_aside``. The latest load day is the stream's watermark: it
    bounds how old a future article can be, so partitions before that article's lookback window are dropped.
    """

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        watermark = as_day(store.latest.watermark or date.min)
        article_day = parse_day(col("dt"))
        on_time = datediff(utc_day("loaded_at"), article_day).between(
            -max_early_days, max_late_days
        )
        on_time &= datediff(day_literal(watermark), article_day) <= max_late_days
        accepted, rejected = _split_by_status(
            with_status(batch).withColumn(
                "status", add_status_check("untimely", ~on_time)
            )
        )
        article_batch = ArticleBatch(store, accepted, rules, reread=True)
        txn.append(LIVE_PAIRS, article_batch.new_pairs())
        txn.append(QUARANTINED_DELIVERIES, rejected)

        watermark = max(
            watermark, accepted.agg(F.max("load_day")).first()[0] or date.min
        )
        retention_cutoff = add_days_clamped(
            watermark, -max_late_days - rules.lookback_days
        )
        txn.set_watermark(str(watermark))
        txn.drop(
            ARTICLES,
            [
                day
                for day in store.partitions(ARTICLES)
                if as_day(day) < retention_cutoff
            ],
        )
        txn.append(
            ARTICLES,
            article_batch.new.filter(col("dt") >= day_literal(retention_cutoff)),
            clustered=True,
        )

    return create_store_writer(deliveries, root, process_batch)


def _split_by_status(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into accepted articles, with their ``load_day``, and rejected rows.

    Each row is materialized in one form only: parsed if accepted, raw if rejected.
    """
    article = F.struct(
        "account_id",
        parse_hash(col("simhash")).alias("simhash"),
        parse_day(col("dt")).alias("dt"),
        utc_day("loaded_at").alias("load_day"),
    )
    structs = {
        "accepted": when(is_ok(), article),
        "refused": when(~is_ok(), F.struct(*QUARANTINED_DELIVERIES.columns)),
    }
    materialized = materialize(
        validated.select(*(struct.alias(name) for name, struct in structs.items()))
    )
    accepted, rejected = (
        materialized.filter(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in structs
    )
    return accepted, rejected


def count_repeats(
    deliveries: DataFrame, root: str, rules: ArticleRules = ARTICLE_RULES
) -> DataStreamWriter:
    """Maintain article and repeat counts per account and day in ``daily_counts``.

    Late data is never dropped: a late original reclassifies the articles that copied it as repeats.
    """
    keys = ["dt", "account_id"]

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        article_batch = ArticleBatch(store, batch, rules)
        repeats = article_batch.new_repeats()
        deltas = union_all(
            [
                article_batch.new.withColumn("n_articles", lit(1)),
                repeats.withColumn("n_repeats", lit(1)),
            ]
        )
        existing = store.read(DAILY_COUNTS, get_partition_values(deltas, "dt"))
        totals = (
            union_all([deltas.withColumn("grew", lit(True)), existing])
            .groupBy(*keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_articles", "n_repeats")),
                bool_or("grew").alias("grew"),
            )
            .filter("grew")
        )
        txn.append(ARTICLES, article_batch.new, clustered=True)
        txn.append(REPEATS, repeats)
        txn.upsert(DAILY_COUNTS, totals.fillna(0), keys)

    return create_store_writer(valid_deliveries(deliveries), root, process_batch)


def watch_buckets(
    deliveries: DataFrame,
    root: str,
    rules: ArticleRules = ARTICLE_RULES,
    warn_size: int = 100,
    crowded_size: int = 1000,
) -> DataStreamWriter:
    """Upsert into ``warnings`` each band bucket that reaches ``warn_size`` in any day's lookback window.

    Bucket sizes are counted per day. Each batch re-aggregates only the windows and buckets that it affects.
    """
    lags = range(rules.lookback_days + 1)

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        new_rows = materialize(
            filter_new_rows(
                store, ARTICLES, materialize(batch.select(*ARTICLE_KEY)), ARTICLE_KEY
            )
        )
        deltas = materialize(
            explode_bands(new_rows, rules)
            .groupBy("dt", *BUCKET_KEY)
            .agg(count("*").alias("n_articles"))
        )
        window_ends = {
            add_days_clamped(as_day(day), lag)
            for day in get_partition_values(new_rows, "dt")
            for lag in lags
        }
        existing = store.read(
            DAILY_BUCKETS,
            {str(add_days_clamped(end, -lag)) for end in window_ends for lag in lags},
        )
        daily_counts = union_all([deltas.withColumn("grew", lit(True)), existing])
        should_warn = (F.sum("n_articles") >= warn_size) & bool_or("grew")
        # Prefilter: a bucket whose total over all these days is below the threshold cannot reach it in any window.
        candidate_buckets = (
            daily_counts.groupBy(*BUCKET_KEY)
            .agg(should_warn.alias("warn"))
            .filter("warn")
        )
        windows = (
            daily_counts.join(candidate_buckets, BUCKET_KEY, "left_semi")
            .withColumn("lag", explode(lit(list(lags))))
            .groupBy(date_add("dt", "lag").alias("window_end"), *BUCKET_KEY)
            .agg(F.sum("n_articles").alias("bucket_size"), should_warn.alias("warn"))
        )
        warnings = windows.filter("warn").withColumn(
            "crowded", col("bucket_size") >= crowded_size
        )
        txn.append(ARTICLES, new_rows)
        txn.append(DAILY_BUCKETS, deltas)
        txn.upsert(WARNINGS, warnings, ["window_end", *BUCKET_KEY])

    return create_store_writer(valid_deliveries(deliveries), root, process_batch)


def watch_bursts(
    deliveries: DataFrame, root: str, min_deliveries: int = 10, disorder: str = "1 hour"
) -> DataStreamWriter:
    """Upsert into ``bursts`` each fingerprint delivered at least ``min_deliveries`` times in one UTC load day.

    This reads no history, so it can run every few seconds and detect a mass mailing in progress.
    ``disorder`` is the watermark delay for out-of-order ``loaded_at`` values: once the watermark passes
    a day, its counts are evicted from the state store and its late deliveries go to ``uncounted``.
    """
    keys = ["load_day", "simhash"]
    valid = valid_deliveries(deliveries).select(*ARTICLE_KEY, "loaded_at")
    counts = (
        valid.withWatermark("loaded_at", disorder)
        .groupBy(window("loaded_at", "1 day"), "simhash")
        .agg(
            count("*").alias("n_deliveries"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("load_day", utc_day("window.start"))
        .select(*BURSTS.columns)
    )

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        combined = materialize(batch)
        updated_counts = combined.filter("n_deliveries IS NOT NULL")
        incoming = combined.filter("n_deliveries IS NULL")
        txn.upsert(
            BURSTS, updated_counts.filter(col("n_deliveries") >= min_deliveries), keys
        )
        # Every counted delivery updates its key, so a delivery with no update was dropped by the watermark.
        txn.append(
            UNCOUNTED_DELIVERIES, incoming.join(updated_counts, keys, "left_anti")
        )

    counts_and_deliveries = union_all(
        [counts, valid.withColumn("load_day", utc_day("loaded_at"))]
    )
    return create_store_writer(counts_and_deliveries, root, process_batch).outputMode(
        "update"
    )


def count_reported_hits(
    deliveries: DataFrame,
    reports: DataFrame,
    root: str,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataStreamWriter:
    """Maintain counts of matching articles and accounts in ``tallies`` for each report in a static set.

    Only hits are stored, once per reported hash regardless of how many reports share that hash.
    """
    report_groups = group_reports(reports)

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        matches = match_articles_by_hash(
            report_groups, articles_with_arrival(batch).drop("n_rows"), rules
        )
        hits = matches.selectExpr(
            "simhash_1 AS reported",
            *(f"{name}_2 AS {name}" for name in [*ARTICLE_KEY, "first_loaded_at"]),
        )
        hits = materialize(hits.withColumn("shard", store.shard_of("reported")))
        existing = store.read(HITS, get_partition_values(hits, "shard"))
        previous_hits = join_aggregates(
            existing, hits.select("reported").distinct(), ["reported"]
        )
        first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
        counts_by_hash = (
            hits.unionByName(previous_hits)
            .groupBy("reported", "account_id")
            .agg(count_distinct("simhash", "dt").alias("n_articles"), first_loaded_at)
            .groupBy(col("reported").alias("simhash_1"))
            .agg(
                F.sum("n_articles").alias("n_articles"),
                count("*").alias("n_accounts"),
                first_loaded_at,
            )
        )
        report_counts = report_groups.expand(counts_by_hash, 1).withColumnRenamed(
            "report_id_1", "report_id"
        )
        txn.append(HITS, hits)
        txn.upsert(
            TALLIES,
            report_counts.withColumn("shard", store.shard_of("report_id")),
            ["report_id"],
        )

    return create_store_writer(deliveries, root, process_batch)
