from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, desc, md5

from namesake.operators.relational import (
    join_skewed,
    with_columns_evaluated_once,
    with_group_aggregates,
    with_row_number,
)
from namesake.workspace import resolve_output_folder, get_shared_folder
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    rows,
    session_settings,
    table,
)

# Lower the AQE thresholds so a few thousand rows count as a skewed partition, without forcing Spark to split it.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def test_skewed_group_is_split_across_tasks(spark):
    members_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS team", "xxhash64(id) AS member"
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        with_size_df = with_group_aggregates(
            members_df, ["team"], count("*").alias("size")
        )
        assert "skew=true" in get_executed_plan(with_size_df)
        assert "skew=true" in get_executed_plan(
            with_size_df.groupBy("team", "size").max("member")
        )
        assert rows(with_size_df.groupBy("size").count()) == [
            (1, 20_000),
            (10_000, 10_000),
        ]


def test_null_join_keys_do_not_match(spark):
    skewed_df = table(spark, "key int", [(0,), (None,)])
    lookup_df = table(spark, "key int, label string", [(0, "zero"), (None, "nothing")])
    assert rows(join_skewed(skewed_df, lookup_df, ["key"], "left")) == [
        (None, None),
        (0, "zero"),
    ]


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = with_row_number(
            spark.range(1000).repartition(5), [desc("id")], "position"
        )
        assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert rows(numbered_df) == [(i, 1000 - i) for i in range(1000)]
    assert rows(with_row_number(spark.range(0), ["id"], "position")) == []


def test_computed_column_is_not_inlined_into_filters(spark):
    digests_df = with_columns_evaluated_once(
        spark.range(3), digest=md5(col("id").cast("string"))
    )
    assert (
        get_executed_plan(digests_df.filter("digest > 'a' AND digest < 'd'")).count(
            "md5"
        )
        == 1
    )


def test_default_output_folders_are_unique_and_under_shared_folder(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
