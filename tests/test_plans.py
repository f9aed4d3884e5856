import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, row_number, spark_partition_id

from nearkin.operators.articles.fingerprints import (
    distinct_articles,
    filter_lookback_window,
)
from nearkin.plans.ordering import with_lag_lead, with_row_number
from nearkin.plans.scratch import materialize, scratch_scope, get_shared_folder
from nearkin.plans.skew import DuplicateGroups, join_aggregates
from nearkin.queries import articles, names
from nearkin.sources.catalog import read_table
from tests.helpers import assert_rows, collect_row_counts, get_final_plan, create_df

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    values = random.Random(1).sample(range(10_000), 600)
    return create_df(
        spark,
        [("hot" if i % 3 else f"key{i % 7}", value) for i, value in enumerate(values)],
        "key string, value int",
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_with_row_number_matches_window_function_when_groups_span_partitions(
    configure, lopsided, groups
):
    configure(NO_COALESCE_SETTINGS)
    expected_df = lopsided.withColumn(
        "place", row_number().over(Window.partitionBy(*groups).orderBy(desc("value")))
    )
    assert collect_row_counts(
        with_row_number(lopsided, groups, [desc("value")], "place")
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("page_rows", [1, 7])
def test_with_lag_lead_matches_window_functions_across_pages(
    configure, lopsided, page_rows
):
    configure(NO_COALESCE_SETTINGS)
    window = Window.partitionBy("key").orderBy("value")
    expected_df = lopsided.select(
        "*", lag("value", 2).over(window), lead("value").over(window)
    )
    actual_df = with_lag_lead(
        lopsided,
        ["key"],
        ["value"],
        {"before": ("value", -2), "after": ("value", 1)},
        page_rows,
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_join_aggregates_allows_aqe_skew_join_on_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 3 > 0, -1, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_aggregates(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df.agg(F.max("value"), F.max("count")))


def test_large_duplicate_groups_expand_fully_across_multiple_partitions(
    spark, configure
):
    configure(NO_COALESCE_SETTINGS)
    rows = [("hot", number) for number in range(60)] + [("cold", 60)]
    duplicate_groups = DuplicateGroups(
        create_df(spark, rows, "key string, number int"), ["key"], shard_rows=5
    )
    pairs_df = duplicate_groups.expand(
        create_df(
            spark, [("hot", "hot"), ("hot", "cold")], "key_1 string, key_2 string"
        ),
        1,
        2,
    )
    assert_rows(
        pairs_df.select("number_1", "number_2"),
        [(left, right) for left in range(60) for right in range(61)],
    )
    assert pairs_df.select(spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize("query", [names.similar_names, articles.distinct_pairs])
def test_self_joins_reuse_shuffle_and_run_in_jvm(spark, data_dir, query):
    plan = get_final_plan(query(spark, data_dir))
    assert "ReusedExchange" in plan
    assert not [
        keyword
        for keyword in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
        if keyword in plan
    ]


def test_lookback_filter_is_pushed_down_to_scan(spark, configure, data_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        distinct_articles(
            filter_lookback_window(
                read_table(spark, data_dir, "fingerprints"), "20240302"
            )
        )
    )
    assert "GreaterThanOrEqual(dt,20240225)" in plan
    assert "ReadSchema: struct<account_id:string,simhash:string,dt:string>" in plan


def test_scratch_tables_use_shared_folder_and_scope_deletes_only_its_own(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_dir = get_table_dir(materialize(spark.range(3)))
        assert inner_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_dir.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
