from collections import Counter

import pytest

from cellmood.operators.joins import join_lookup, join_many_to_many, join_one_to_many
from cellmood.operators.skew import HotKeys, frequent_values, hot_key_condition
from tests.tables import make_df, collect_sorted_rows

N_FACTS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END"
    return spark.range(0, N_FACTS, 1, 8).selectExpr(f"{key_expr} AS key", "id AS fact")


@pytest.fixture
def sixteen_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def lookup(spark):
    return spark.range(5, 1200, 2).selectExpr("int(id) AS key", "id * 10 AS looked_up")


def get_max_partition_size(df):
    sizes_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return max(size for _, size in sizes_df.collect())


@pytest.mark.usefixtures("sixteen_tasks")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_reduces_skew_without_changing_results(
    as_on_a_cluster, facts, lookup, how
):
    joined_df = join_lookup(facts, lookup, ["key"], how)
    baseline_df = facts.join(lookup, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(baseline_df)
    assert get_max_partition_size(baseline_df) > N_FACTS / 3
    assert get_max_partition_size(joined_df) < N_FACTS / 8


def test_one_to_many_join_keeps_unmatched_parents(as_on_a_cluster, facts, lookup):
    joined_df = join_one_to_many(lookup, facts, ["key"])
    assert joined_df.columns == ["key", "looked_up", "fact"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup.join(facts, "key", "left")
    )
    assert get_max_partition_size(joined_df) < N_FACTS / 8


def test_many_to_many_join_handles_skew_on_both_sides(spark, as_on_a_cluster):
    df = spark.range(0, 4500, 1, 8).selectExpr("if(id % 3 = 0, -1, id) AS key")
    joined_df = join_many_to_many(df, df.withColumn("other", df.key), ["key"])
    assert joined_df.columns == ["key", "other"]
    assert joined_df.count() == 1500**2 + 3000
    assert get_max_partition_size(joined_df) < 1500**2 / 4


def test_large_fan_out_is_distributed_even_with_broadcast_join(spark):
    df = spark.range(0, 1_000, 1, 1).selectExpr("id DIV 1000 AS key")
    joined_df = join_many_to_many(df, df.withColumn("other", df.key), ["key"])
    assert joined_df.count() == 1_000**2
    assert get_max_partition_size(joined_df) < 1_000**2 / 6


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("keys", [["key"], ["key", "month"], ["month", "key"]])
def test_null_keys_are_spread_across_partitions_even_when_rare(spark, lookup, keys):
    facts = spark.range(0, N_FACTS, 1, 8).selectExpr(
        "nullif(id % 100, 0) AS key", "1 AS month"
    )
    lookup = lookup.selectExpr("*", "key % 3 AS month").select(*keys, "looked_up")
    joined_df = join_lookup(facts, lookup, keys, "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, keys, "left")
    )
    key_partitions = joined_df.selectExpr("key", "spark_partition_id()").collect()
    null_counts = Counter(
        partition_id for key, partition_id in key_partitions if key is None
    )
    assert sum(null_counts.values()) == N_FACTS / 100
    assert max(null_counts.values()) < N_FACTS / 200


def test_mildly_skewed_key_gets_few_salts_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "8")
    df = session.range(0, 3_000_000, 1, 4).selectExpr(
        "if(id % 2500 = 0, -1, id % 9973) AS key"
    )
    n_salts = HotKeys(df, ["key"]).n_salts(["key"])
    salt_counts_df = make_df(session, "key long", -1, 5).selectExpr("key", n_salts)
    assert collect_sorted_rows(salt_counts_df) == [(-1, 16), (5, 1)]


def test_null_keys_never_match(spark):
    parents_df = make_df(spark, "key int, a int", (None, 1))
    children_df = make_df(spark, "key int, b int", (None, 2))
    assert collect_sorted_rows(join_one_to_many(parents_df, children_df, ["key"])) == [
        (None, 1, None)
    ]


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert hot_key_condition(spark.range(0), ["id"]) is None
    assert (
        hot_key_condition(spark.range(N_FACTS).selectExpr("id % 1000 AS key"), ["key"])
        is None
    )


def test_frequent_values_exclude_nulls_and_rare_values(facts):
    ((name, value, n_values, estimate),) = frequent_values(
        facts, ["key", "fact"], 0.01
    ).collect()
    assert (name, value, n_values) == ("key", 7, N_FACTS * 5 // 6)
    assert estimate == pytest.approx(N_FACTS / 3, abs=N_FACTS / 500)


def test_rejects_unsupported_join_type(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        join_lookup(facts, lookup, ["key"], "full")
