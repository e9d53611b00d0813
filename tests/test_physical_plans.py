"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from spokeflow import apply_mapping, scan_parquet, station_year_stats
from spokeflow.operators.mapping import match_sources
from spokeflow.queries import curation, fleet, quality, tables
from spokeflow.reports.fleet import overlapping_rides
from spokeflow.schemas import (
    END_COORDINATE_COLUMNS,
    START_COORDINATE_COLUMNS,
    TRIP_MAPPING,
)

# The JVM does not JIT-compile larger methods, and interpreting them is several times slower.
JIT_METHOD_LIMIT_BYTES = 8_000


@pytest.fixture
def explain(configure, capsys):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 2_000,
        }
    )

    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_statistics_read_seven_columns_and_shuffle_once(spark, sample_dir, explain):
    plan = explain(station_year_stats(tables.read_trips(spark, sample_dir)))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_cols = {
        "tripduration",
        "starttime",
        "start_station_name",
        *START_COORDINATE_COLUMNS,
        *END_COORDINATE_COLUMNS,
    }
    assert set(re.findall(r"(\w+):", schema)) == expected_cols
    assert re.findall(r"\w+Aggregate|Exchange|Python", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_skew_handling_adds_no_join_or_scan_without_hot_keys(
    spark, sample_dir, explain
):
    plan = explain(fleet.overlapping_bike_trips(spark, sample_dir))
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_uniform_high_volume_keys_are_not_split(spark, explain):
    time_exprs = (
        f"string(timestamp_seconds(id + {offset})) AS {prefix}time"
        for offset, prefix in enumerate(["start", "stop"])
    )
    plan = explain(
        overlapping_rides(
            spark.range(40 * 20_000).selectExpr("id % 40 AS bikeid", *time_exprs)
        )
    )
    assert "Join" not in plan and plan.count("Range (") == 1


def test_codegen_methods_stay_under_jit_limit(spark, sample_dir, explain):
    raw_df = tables.raw_trips(spark, sample_dir)
    for df in (
        apply_mapping(raw_df, match_sources(TRIP_MAPPING, raw_df.columns)),
        curation.schema_drift_by_file(spark, sample_dir),
        curation.resolve_mixed_columns(spark, sample_dir),
        quality.repair_trips(spark, sample_dir),
        quality.repaired_station_year_stats(spark, sample_dir),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES
