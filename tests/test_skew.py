"""Test that skew-aware operators match their plain versions and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.operators import ordered, skew
from spokeflow.operators.percentiles import exact_percentiles
from spokeflow.operators.sampling import stratified_sample
from tests.comparison import assert_rows_equal
from tests.conditions import NO_BROADCAST, LOW_HOT_KEY_THRESHOLD
from tests.made_up import LONG_MAX, LONG_MIN

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table with half its rows on key 0 and a few null keys and values."""
    return spark.range(0, 4_000, 1, 32).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 401, 400)) AS key",
        "nullif(id * 37 % 101, 5) AS value",
    )


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST | LOW_HOT_KEY_THRESHOLD], ids=["small", "large"]
)
def test_lookup_join_matches_null_safe_join(spark, configure, facts, settings, how):
    configure(settings)
    lookup = spark.createDataFrame(
        [(0, "hot"), (3, "cold"), (None, "null")], "key long, x string"
    )
    expected = skew.null_safe_join(facts, lookup, ["key"], how)
    assert_rows_equal(skew.lookup_join(facts, lookup, ["key"], how), expected)


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, configure, facts
):
    configure(NO_BROADCAST | LOW_HOT_KEY_THRESHOLD | AQE_DISABLED)
    lookup = spark.range(401).toDF("key")
    assert max_partition_share(facts.join(lookup, "key")) > 0.5
    assert max_partition_share(skew.lookup_join(facts, lookup, ["key"])) < 0.25


def test_broadcast_estimate_uses_uncompressed_string_size(spark, configure):
    configure({skew.BROADCAST_SETTING: 100_000})
    assert skew.fits_broadcast(spark.range(100).selectExpr("'x'"))
    assert not skew.fits_broadcast(spark.range(100).selectExpr("repeat('x', 2000)"))
    assert not skew.fits_broadcast(
        spark.range(100).selectExpr("array(repeat('x', 2000))")
    )


@pytest.mark.parametrize("by_ranges", [False, True])
def test_ordered_operators_match_native_window_functions(configure, facts, by_ranges):
    configure(LOW_HOT_KEY_THRESHOLD | AQE_DISABLED)
    ordering = ordered.Ordering(["key"], ["id"], F.expr("id DIV 50"))
    if by_ranges:
        is_hot = skew.find_hot_keys(facts, ["key"])
        facts, ordering = ordered.assign_range_blocks(facts, ["key"], ["id"], is_hot)
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    totals = ordered.with_running_total(facts, ordering, "value", "x")
    assert_rows_equal(
        totals, facts.withColumn("x", F.sum("value").over(window)).fillna({"x": 0})
    )
    assert max_partition_share(totals) < 0.25
    assert_rows_equal(
        ordered.with_max_before(facts, ordering, "value", "x"),
        facts.withColumn("x", F.max("value").over(preceding_window)),
    )
    assert_rows_equal(
        ordered.with_previous(facts, ordering, "x").select("id", "x.id"),
        facts.select("id", F.lag("id").over(window)),
    )


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(1)
    groups = {
        None: [LONG_MIN, LONG_MAX, 0],
        "one": [5],
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(700)] + [42] * 300,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("void", None)], "key string, value bigint")
    percentiles = (1, 50, 99, 100)
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", {f"p{p}": p for p in percentiles}),
        [
            (
                key,
                len(values),
                *(sorted(values)[(p * len(values) - 1) // 100] for p in percentiles),
            )
            for key, values in groups.items()
        ],
    )


def test_stratified_sample_has_exact_quotas_and_samples_duplicates_individually(spark):
    duplicates_df = spark.range(30_000).selectExpr("'big' AS stratum", "-1L AS value")
    unique_df = spark.range(30_102).selectExpr(
        "if(id = 0, 'one', if(id <= 101, NULL, 'big'))", "id"
    )
    df = duplicates_df.union(unique_df)
    sample = stratified_sample(df, ["stratum"], one_in=100).collect()

    weights = Counter((row.stratum, row.sample_weight) for row in sample)
    assert weights == {("big", 100.0): 600, (None, 50.5): 2, ("one", 1.0): 1}
    value_counts = Counter(row.value for row in sample)
    assert value_counts.pop(-1) == pytest.approx(300, abs=50)
    assert set(value_counts.values()) == {1}

    assert_rows_equal(
        stratified_sample(df.repartition(3), ["stratum"], one_in=100), sample
    )
    assert set(stratified_sample(df, ["stratum"], one_in=100, seed=1).collect()) != set(
        sample
    )
