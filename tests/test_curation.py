"""Tests for column mapping, schema inference, choice types and null fields, using synthetic raw data."""

import math

import pytest
from pyspark.sql import functions as F

from spokeflow import (
    apply_mapping,
    curate_trips,
    drop_null_fields,
    infer_schema,
    resolve_choice,
)
from spokeflow.schemas import DELIVERY_HEADER, TRIP_TYPES, ddl
from tests.comparison import assert_rows_equal
from tests.made_up import make_trip


def make_string_df(spark, **columns):
    schema = ddl(dict.fromkeys(columns, "string"))
    return spark.createDataFrame(list(zip(*columns.values(), strict=True)), schema)


def make_delivery_df(spark, *trips):
    rows = [
        [None if value is None else str(value) for value in row.values()]
        for row in trips
    ]
    return spark.createDataFrame(rows, ddl(dict.fromkeys(DELIVERY_HEADER, "string")))


@pytest.fixture
def mixed(spark):
    return make_string_df(
        spark,
        whole=["1", " +2", "3"],
        widened=["40", "40.5", None],
        years=["1985", "\\N", None],
        sizes=["1", "2.5", " "],
        words=["a", "NaN", ""],
        nothing=[None] * 3,
    )


def test_apply_mapping_selects_renames_and_casts_in_mapping_order(spark):
    df = make_string_df(spark, **{"a.b c": ["7", "1985.0"], "unmapped": ["x", "y"]})
    mapped_df = apply_mapping(
        df,
        [
            ("absent", "string", "gone", "double"),
            ("a.b c", "string", "whole", "long"),
            ("a.b c", "string", "real", "double"),
        ],
    )
    assert mapped_df.dtypes == [
        ("gone", "double"),
        ("whole", "bigint"),
        ("real", "double"),
    ]
    assert_rows_equal(mapped_df, [(None, 7, 7.0), (None, None, 1985.0)])


def test_apply_mapping_returns_null_on_cast_overflow(spark):
    df = spark.createDataFrame([(5,), (2**40,)], "n bigint")
    assert_rows_equal(apply_mapping(df, [("n", "bigint", "n", "int")]), [(5,), (None,)])


@pytest.mark.parametrize("targets", [[], ["a", "A"]])
def test_apply_mapping_rejects_empty_or_duplicate_targets(spark, targets):
    with pytest.raises(ValueError, match="mapping"):
        apply_mapping(
            spark.range(1), [("id", "bigint", name, "bigint") for name in targets]
        )


def test_inferred_types_and_counts(mixed):
    assert_rows_equal(
        infer_schema(mixed),
        [
            ("whole", 1, "bigint", 3, 0, 0, 0),
            ("widened", 2, "double", 1, 1, 0, 1),
            ("years", 3, "choice", 1, 0, 1, 1),
            ("sizes", 4, "choice", 1, 1, 1, 0),
            ("words", 5, "string", 0, 0, 3, 0),
            ("nothing", 6, "null", 0, 0, 0, 3),
        ],
    )


def test_infer_schema_detects_type_conflict_in_last_row(spark):
    df = spark.range(50_000).selectExpr("if(id = 49999, 'n/a', string(id)) AS n")
    assert infer_schema(df).first().inferred_type == "choice"


def test_only_mixed_type_columns_become_structs(mixed):
    resolved_df = resolve_choice(mixed)
    assert dict(resolved_df.dtypes) == dict(mixed.dtypes) | {
        "years": "struct<long:bigint,string:string>",
        "sizes": "struct<double:double,string:string>",
    }
    assert resolved_df.select("years", "sizes").collect() == [
        ((1985, None), (1.0, None)),
        ((None, "\\N"), (2.5, None)),
        (None, (None, " ")),
    ]


def test_drop_null_fields_removes_all_null_fields_recursively(spark):
    df = spark.createDataFrame(
        [("", math.nan, None, (1, None, (None,)), (None,), [None]), (None,) * 6],
        "blank string, nan double, gone int, part struct<kept: int, gone: int, in: struct<x: int>>,"
        " hollow struct<x: int>, list array<int>",
    )
    pruned_df = drop_null_fields(df)
    assert pruned_df.schema.simpleString() == (
        "struct<blank:string,nan:double,part:struct<kept:int>,list:array<int>>"
    )
    assert [row.part for row in pruned_df.collect()] == [(1,), None]


def test_drop_null_fields_keeps_field_populated_only_in_last_row(spark):
    sparse_col = F.when(F.col("id") == 49_999, 1)
    df = spark.range(50_000).withColumns(
        {"rare": sparse_col, "none": F.lit(None).cast("int")}
    )
    assert drop_null_fields(df).columns == ["id", "rare"]


def test_drop_null_fields_keeps_typed_fields_of_empty_dataframe(spark):
    assert drop_null_fields(spark.range(0).withColumn("void", F.lit(None))).columns == [
        "id"
    ]


def test_curation_keeps_every_row_and_drops_all_null_columns(spark):
    raw_df = make_delivery_df(
        spark, make_trip(gender=None), make_trip(gender="?", tripduration="412 s")
    )
    curated_df = curate_trips(raw_df.withColumn("remarks", F.lit("flat tyre")))
    assert curated_df.dtypes == list(TRIP_TYPES.items())[:-1]
    assert_rows_equal(curated_df.select("tripduration"), [(600,), (None,)])


def test_struct_conflict_policy_leaves_string_columns_unchanged(spark):
    raw_df = make_delivery_df(
        spark, make_trip(), make_trip(birth_year="\\N", start_station_name="418")
    )
    assert dict(curate_trips(raw_df, on_conflict="struct").dtypes) == TRIP_TYPES | {
        "birth_year": "struct<long:bigint,string:string>"
    }


def test_curation_preserves_all_null_rows(spark):
    assert (
        curate_trips(make_delivery_df(spark, *[dict.fromkeys(TRIP_TYPES)] * 2)).count()
        == 2
    )


def test_curation_rejects_unknown_conflict_policy(spark):
    with pytest.raises(ValueError, match="on_conflict"):
        curate_trips(spark.range(1), on_conflict="guess")
