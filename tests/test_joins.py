"""Lookup and as-of joins return complete results and distribute a hot key across many tasks."""

from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    nullifzero,
    spark_partition_id,
    when,
)

from creditproof.operators import joins
from creditproof.operators.joins import (
    as_of_join,
    lookup_join,
    salts_needed,
    sparse_join,
    with_group_minimum,
)
from creditproof.operators.rows import repeat_rows

N_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical, with a null key."""
    return spark.range(0, N_ROWS, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_small_lookup_is_broadcast_and_matches_null_keys(spark, skewed):
    lookup_df = spark.sql("VALUES (NULL, 'hot'), (1, 'one') AS lookup(key, label)")
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert dict(joined_df.groupBy("label").count().collect()) == {
        "hot": N_ROWS // 3,
        "one": 1,
    }


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_large_lookup_distributes_hot_key_without_dropping_rows(spark, skewed):
    lookup_df = spark.sql("VALUES (NULL, 'hot'), (1, 'one') AS lookup(key, label)")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "left")
    assert joined_df.columns == ["key", "label"]
    assert dict(joined_df.groupBy("label").count().collect()) == {
        "hot": N_ROWS // 3,
        "one": 1,
        None: 2 * N_ROWS // 3 - 1,
    }
    assert max(get_partition_sizes(joined_df)) < N_ROWS / 8


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("store", [True, False])
def test_sparse_join_is_exact_with_saturated_filter(spark, skewed, monkeypatch, store):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    lookup_df = spark.range(3_000).select(nullifzero("id").alias("key"))
    counts = dict(
        sparse_join(skewed, lookup_df, "key", store=store)
        .groupBy("key")
        .count()
        .collect()
    )
    assert counts == {None: N_ROWS // 3} | {key: 1 for key in range(3_000) if key % 3}


@pytest.mark.usefixtures("without_broadcasts")
def test_sparse_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "salted_join", lambda df, *_: df)
    shuffled_ids = {
        row.id
        for row in sparse_join(spark.range(N_ROWS), spark.range(1_000), "id").collect()
    }
    assert shuffled_ids >= set(range(1_000)) and len(shuffled_ids) < 1_010


def test_only_hot_keys_are_salted_regardless_of_partition_count(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("creditproof.operators.joins.task_count", lambda _: 8_000)
    assert salts_needed(spark.range(399_000), ["id"]) is None
    salted_df = (
        skewed.distinct()
        .withColumn("n_salts", salts_needed(skewed, ["key"]))
        .filter("n_salts > 1")
    )
    assert salted_df.collect() == [(None, 64)]


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_group_minimum_distributes_hot_key(spark):
    df = spark.range(3, N_ROWS).selectExpr("id", "if(id % 3 = 0, 3, id) AS key")
    result_df = with_group_minimum(df, "key", "id", least=col("id"))
    assert result_df.filter("least = key").count() == N_ROWS - 3
    assert max(get_partition_sizes(result_df)) < N_ROWS / 8


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, 10, 10, 20, 20]), (True, [10, 20, 20, None, None])],
)
def test_as_of_join_matches_same_day_only_when_backward(spark, forward, expected):
    df = spark.createDataFrame(
        [(1, date(2022, 1, day)) for day in (9, 10, 11, 20, 21)], "key long, seen date"
    )
    events = [
        (1, date(2022, 1, 10), 10),
        (1, date(2022, 1, 20), 20),
        (2, date(2022, 1, 15), 99),
    ]
    events = spark.createDataFrame(events, "key long, happened date, mark int")
    joined_df = as_of_join(df, events, "key", "seen", "happened", forward=forward)
    assert joined_df.columns == ["key", "seen", "happened", "mark"]
    assert [row.mark for row in joined_df.orderBy("seen").collect()] == expected


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_as_of_join_distributes_hot_key(spark, skewed):
    df = skewed.fillna(0).withColumn("seen", lit(date(2022, 2, 1)))
    events_df = spark.sql("SELECT 0L AS key, DATE '2022-01-01' AS happened")
    joined_df = as_of_join(df, events_df, "key", "seen", "happened")
    assert joined_df.dropna().count() == N_ROWS // 3
    assert max(get_partition_sizes(joined_df.dropna())) < N_ROWS / 8


def test_filter_after_as_of_join_does_not_duplicate_search_expressions(spark):
    date_col = date_add(lit(date(2000, 1, 1)), col("id").cast("int"))
    df = spark.range(8000).select(lit(1).alias("key"), date_col.alias("seen"))
    events_df = spark.range(0, 8000, 2).select(
        lit(1).alias("key"), date_col.alias("happened")
    )
    same_day_df = as_of_join(df, events_df, "key", "seen", "happened").filter(
        "happened = seen"
    )
    assert (
        same_day_df._jdf.queryExecution().optimizedPlan().toJSON().count("GetArrayItem")
        < 100
    )
    assert same_day_df.count() == 4000


def test_repeat_rows_splits_large_repeat_count_across_tasks(spark):
    df = spark.sql(
        "VALUES ('none', 0L), ('one', 1L), ('many', 1000001L) AS rows(name, copies)"
    )
    repeated_df = repeat_rows(df, "copies")
    assert dict(repeated_df.groupBy("name").count().collect()) == {
        "one": 1,
        "many": 1_000_001,
    }
    assert max(get_partition_sizes(repeated_df)) < 500_000
