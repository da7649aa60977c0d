"""Tests for skew handling: splitting hot keys must not change results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of, settings
from ticketloom.analytics.audits import log_quality_audit
from ticketloom.operators import ordered, skew
from ticketloom.operators.grouping import top_n_per_key
from ticketloom.sources.logs import Logs
from ticketloom.sources.scratch import materialize

ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: 1/3 of rows have key 0, 1/6 a null key and 1/5 a null value."""
    return materialize(
        spark.range(ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 1500 END AS key",
            "if(id = 33, NULL, concat(hash(id), '\"é')) AS place",
            "if(id % 5 = 0, NULL, pmod(hash(id), 100)) AS value",
        )
    )


@pytest.fixture
def hot_from_200_rows(spark, as_if_huge):
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "200"}):
        yield


def test_small_tables_skip_hot_key_detection(rows):
    assert skew.find_hot_keys(rows, ["key"]) is None


def test_table_of_unknown_size_does_not_fit_broadcast_threshold(spark):
    assert not skew.fits_broadcast_threshold(
        spark.sparkContext.parallelize([(1,)]).toDF("id int")
    )


def count_splits_by_key(df):
    hot_keys = skew.find_hot_keys(df, ["key"])
    replicated_df = hot_keys.repeat(hot_keys.split(df)[1].select("key").distinct())
    return dict(rows_of(replicated_df.groupBy("key").count()))


def test_split_count_scales_with_hot_key_size(rows, hot_from_200_rows):
    split_counts = count_splits_by_key(rows)
    assert split_counts.keys() == {0, None}
    assert 5 < split_counts[None] < 0.75 * split_counts[0]


def test_hot_key_threshold_is_independent_of_table_size(spark, hot_from_200_rows):
    large_df = spark.range(50_000_000).selectExpr("if(id % 25000 = 0, -1, id) AS key")
    split_counts = count_splits_by_key(large_df)
    assert split_counts.keys() == {-1} and split_counts[-1] >= 2000 / 200


def test_skew_join_handles_hot_key_list_over_broadcast_limit(
    spark, rows, hot_from_200_rows, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_BROADCAST_KEYS", 1)
    lookup_df = spark.range(1500).selectExpr("id AS key", "id * 10 AS found")
    joined_df = skew.skew_join(rows, lookup_df, ["key"], ["id"])
    assert_same_rows(rows_of(joined_df), rows_of(rows.join(lookup_df, "key", "left")))


def test_scan_matches_native_window_functions(rows, hot_from_200_rows):
    value = F.col("value")
    sparse_id = F.when(F.col("value") == 7, F.col("id"))
    actual_df = ordered.scan(
        rows,
        ["key"],
        ["place"],
        a=ordered.previous_row("value"),
        b=ordered.next_row("value"),
        c=ordered.last_non_null_before(sparse_id),
        d=ordered.min_after(sparse_id),
        e=ordered.sum_before(value),
        f=ordered.sum_after(value),
    )
    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "*",
        F.lag(F.struct(value)).over(window),
        F.lead(F.struct(value)).over(window),
        F.last(sparse_id, ignorenulls=True).over(preceding),
        F.min(sparse_id).over(following),
        F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        F.coalesce(F.sum(value).over(following), F.lit(0)),
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_native_join_with_narrower_key_type(
    spark, rows, hot_from_200_rows, how
):
    lookup_df = spark.range(0, 1500, 2).selectExpr(
        "cast(id AS int) AS key", "id * 10 AS found"
    )
    joined_df = skew.skew_join(rows, lookup_df, ["key"], ["id"], how)
    assert_same_rows(rows_of(joined_df), rows_of(rows.join(lookup_df, "key", how)))


def test_skew_join_balances_partitions(spark, rows, hot_from_200_rows):
    lookup_df = spark.range(1500).toDF("key")
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    with settings(spark, conf):
        joined_df = skew.skew_join(rows, lookup_df, ["key"], ["id"])
        partition_ids = [
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        ]
    assert max(map(partition_ids.count, set(partition_ids))) < ROWS / 10


def test_group_aggregates_and_top_n_preserve_null_keys(rows, hot_from_200_rows):
    window = Window.partitionBy("key")
    totals_df = skew.with_group_aggregates(rows, ["key"], ["id"], total=F.sum("value"))
    assert_same_rows(
        rows_of(totals_df), rows_of(rows.select("*", F.sum("value").over(window)))
    )

    row_number = F.row_number().over(window.orderBy("id")).alias("n")
    expected = rows.select("*", row_number, F.count("*").over(window)).where("n <= 2")
    assert_same_rows(
        rows_of(top_n_per_key(rows, "key", ["id"], 2, "n", "all")), rows_of(expected)
    )


@pytest.fixture
def rows_per_task(spark, hot_from_200_rows, monkeypatch):
    """Record each scan task's row count, with a 100-row target and two shuffle partitions."""
    original_look = ordered.OrderedRows.look
    partition_sizes = []

    def record_partition_sizes(self, **kwargs):
        result = original_look(self, **kwargs)
        partition_ids = [
            r[-1] for r in result.rows.select("*", F.spark_partition_id()).collect()
        ]
        partition_sizes.extend(map(partition_ids.count, set(partition_ids)))
        return result

    monkeypatch.setattr(ordered.OrderedRows, "look", record_partition_sizes)
    conf = {
        "spark.ticketloom.sortedRowsPerTask": "100",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, conf):
        yield partition_sizes


@pytest.mark.parametrize("keys", [100, 400])
def test_audit_task_size_stays_bounded_as_logs_grow(spark, rows_per_task, keys):
    # Each key has a duplicated record, then records with tied, out-of-order and null timestamps.
    records_expr = (
        "inline(array((0, 5), (0, 5), (1, 5), (2, 4), (3, NULL))) AS (arrival, day)"
    )
    log_df = (
        spark.range(keys)
        .selectExpr("id", "id AS ticket_id", records_expr)
        .selectExpr(
            "*",
            "id * 4 + arrival AS seq",
            "make_timestamp_ntz(2024, 1, day, 0, 0, 0) AS updated_at",
            "TIMESTAMP_NTZ '2024-01-31' AS fetched_at",
        )
    )
    audit_df = log_quality_audit(Logs(log_df, log_df, log_df)).drop("fetch_date")
    expected = [
        (entity, 5 * keys, 4 * keys, keys, keys, keys) for entity in Logs._fields
    ]
    assert_same_rows(rows_of(audit_df), expected)
    assert max(rows_per_task) <= 200


def test_hot_key_scan_uses_more_tasks_than_shuffle_partitions(spark, rows_per_task):
    single_key_df = spark.range(ROWS).selectExpr("id % 1 AS key", "id")
    actual_df = ordered.scan(
        single_key_df, ["key"], ["id"], before=ordered.sum_before(F.lit(1))
    )
    assert_same_rows(rows_of(actual_df), [(0, i, i) for i in range(ROWS)])
    assert max(rows_per_task) <= ROWS / 6
