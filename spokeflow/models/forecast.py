"""Forecast daily departures per station for the coming months.

A forecast is the product of the recent system-wide daily rate, a seasonal factor from the same
months in earlier years, the station's recent share of departures, and its day-of-week factor.
All components are estimated from the full history of daily counts, computed in one scan of the
trips. No count is modified or dropped: medians and capped weights handle outlier days and missing
months. Only tables with one row per weekday or per calendar month are broadcast.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.names import with_pushdown_barrier
from spokeflow.functions.times import parse_iso_date_prefix
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.scratch import materialize

log = logging.getLogger(__name__)

_BASE_MONTHS = 3
_SHARE_HALF_LIFE_DAYS = 120
# Pseudocount that smooths a station's weekday pattern toward the system-wide pattern.
_WEEKDAY_PRIOR_TRIPS = 70
# Cap one day's contribution to the shares at this multiple of a typical day in its month.
_MAX_DAY_FACTOR = 4


def daily_demand(trips: DataFrame) -> DataFrame:
    """Count ``departures`` per ``start_station_id`` and ``day``, omitting days with none."""
    return (
        trips.select(
            "start_station_id",
            with_pushdown_barrier(day=parse_iso_date_prefix("starttime")),
        )
        .dropna()
        .groupBy("start_station_id", "day")
        .agg(F.count("*").alias("departures"))
    )


def _month_offset(date_col: str, start_date: date) -> str:
    return f"floor(months_between({date_col}, DATE '{start_date}'))"


def _monthly_rates(daily_totals: DataFrame, start_date: date) -> DataFrame:
    """Return the daily departure ``rate`` in the median week of each ``month`` with departures."""
    start, end = (
        f"add_months(DATE '{start_date}', int(month) + {shift})" for shift in (0, 1)
    )
    in_week = "datediff(own.day, begin) - shift BETWEEN 0 AND width - 1"
    week_avg = f"aggregate(days, 0L, (sum, own) -> sum + if({in_week}, own.departures, 0)) / width"
    return (
        daily_totals.groupBy("month")
        .agg(F.collect_list(F.struct("day", "departures")).alias("days"))
        .withColumn(
            "begin", F.greatest(F.expr(start), daily_totals.agg(F.min("day")).scalar())
        )
        .withColumn("length", F.expr(f"greatest(datediff({end}, begin), 1)"))
        .withColumn("width", F.expr("least(length, 7)"))
        .withColumn(
            "weeks",
            F.expr(f"transform(sequence(0, length - width), shift -> {week_avg})"),
        )
        .selectExpr("month", "array_sort(weeks)[int(size(weeks) / 2)] AS rate")
    )


def _system_rates(rates: DataFrame) -> DataFrame:
    """Forecast the system-wide daily departure ``rate`` for each of the 12 months ``ahead``.

    A cycle is the year following an anniversary of the forecast start, with the months just before
    it as the baseline. A month's seasonal factor is its median ratio to the baseline across cycles,
    which captures a recurring winter closure but ignores a one-off data gap. A level shift that
    persists into the next baseline is not treated as seasonality.
    """
    calendar = rates.selectExpr("min(month) AS first").selectExpr(
        "explode(sequence(first, -1))"
    )
    months = calendar.toDF("month").join(rates, "month", "left").fillna(0.0, ["rate"])
    months = months.selectExpr(
        "rate", "pmod(month, 12) AS ahead", "floor(month / 12) AS cycle"
    )
    baselines = months.filter(f"ahead >= 12 - {_BASE_MONTHS}").groupBy("cycle")
    baselines = materialize(baselines.agg(F.avg("rate").alias("next_base")), "bases")
    level = "least(greatest(rate, least(base, next_base)), greatest(base, next_base))"
    seasonality = (
        months.join(baselines, "cycle")
        .join(baselines.selectExpr("cycle + 1 AS cycle", "next_base AS base"), "cycle")
        .filter("least(base, next_base) > 0")
        .groupBy("ahead")
        .agg(F.expr(f"median(rate / {level}) AS season"))
    )
    current_rate = baselines.filter("cycle = -1").select("next_base").scalar()
    horizon = (
        rates.sparkSession.range(0, 12, 1, 1)
        .toDF("ahead")
        .join(seasonality, "ahead", "left")
    )
    return horizon.select(
        "ahead", (F.coalesce("season", F.lit(1.0)) * current_rate).alias("rate")
    )


def _station_shares(
    history: DataFrame, daily_totals: DataFrame, start_date: date
) -> DataFrame:
    """Return the time-decayed departure ``share`` since opening, for stations active last month."""
    decay = f"pow(0.5, datediff(DATE '{start_date}', day) / {_SHARE_HALF_LIFE_DAYS})"
    decayed_sum = f"sum(departures * weight * {decay})"
    stations = history.groupBy("start_station_id").agg(
        F.expr(f"{decayed_sum} AS own"),
        F.min("month").alias("month"),
        F.max("month").alias("latest"),
    )
    cumulative_totals = daily_totals.groupBy("month").agg(
        F.expr(f"sum({decayed_sum}) OVER (ORDER BY month DESC) AS total")
    )
    active_stations = stations.filter("latest = -1").join(
        F.broadcast(cumulative_totals), "month"
    )
    return active_stations.selectExpr("start_station_id", "own / total AS share")


def _weekday_factors(history: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return demand per station and ``weekday`` as a ratio to the station's daily mean."""
    weekday = F.weekday("day").alias("weekday")
    weighted_count = "departures * weight"
    system_total = daily_totals.selectExpr(f"sum({weighted_count})").scalar()
    weekday_totals = daily_totals.groupBy(weekday).agg(
        F.expr(f"sum({weighted_count}) AS usual")
    )
    weekday_sums = ", ".join(
        f"sum(if(weekday(day) = {day}, {weighted_count}, 0))" for day in range(7)
    )
    station_totals = history.groupBy("start_station_id").agg(
        F.expr(f"array({weekday_sums}) AS week")
    )
    smoothed = (
        F.col("own")
        + _WEEKDAY_PRIOR_TRIPS * F.coalesce("usual", F.lit(0)) / system_total
    )
    return (
        station_totals.selectExpr(
            "start_station_id", "posexplode(week) AS (weekday, own)"
        )
        .join(F.broadcast(weekday_totals), "weekday", "left")
        .withColumn("trips", smoothed)
        .withColumn(
            "factor", F.expr("trips / avg(trips) OVER (PARTITION BY start_station_id)")
        )
        .select("start_station_id", "weekday", "factor")
    )


def forecast_departures(
    demand: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``predicted_departures`` per ``forecast_date`` for stations active in the prior month.

    ``demand`` is a materialized :func:`daily_demand`. Only days before ``start_date`` are used.
    """
    if end_date < start_date:
        raise ValueError("the forecast must not end before it starts")
    past_demand = demand.filter(F.col("day") < start_date)
    month = F.expr(f"{_month_offset('day', start_date)} AS month")
    daily_totals = past_demand.groupBy("day").agg(
        month, F.sum("departures").alias("departures")
    )
    daily_totals = materialize(daily_totals, "system-demand")
    rates = materialize(_monthly_rates(daily_totals, start_date), "rates")
    weight = F.expr(f"least(1, {_MAX_DAY_FACTOR} * (rate + 1) / departures)")
    daily_totals = materialize(
        daily_totals.join(F.broadcast(rates), "month").withColumn("weight", weight),
        "days",
    )
    history = lookup_join(
        past_demand, daily_totals.select("day", "month", "weight"), ["day"]
    )
    station_days = _station_shares(history, daily_totals, start_date).selectExpr(
        "*",
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS forecast_date",
    )
    return (
        station_days.withColumn(
            "ahead", F.expr(f"{_month_offset('forecast_date', start_date)} % 12")
        )
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(F.broadcast(_system_rates(rates)), "ahead")
        .join(_weekday_factors(history, daily_totals), ["start_station_id", "weekday"])
        .withColumn("predicted_departures", F.expr("rate * share * factor"))
        .select("start_station_id", "forecast_date", "predicted_departures")
    )


def forecast_errors(
    forecast: DataFrame, demand: DataFrame, start_date: date
) -> DataFrame:
    """Return one row of backtest metrics, with a baseline that repeats the last observed week."""

    def select_departures(date_col: str, count_col: str) -> DataFrame:
        return demand.selectExpr(
            "start_station_id", f"day AS {date_col}", f"departures AS {count_col}"
        )

    start_sql = f"DATE '{start_date}'"
    baseline_date = (
        f"date_add({start_sql}, datediff(forecast_date, {start_sql}) % 7 - 7)"
    )
    comparison = (
        forecast.withColumn("model_day", F.expr(baseline_date))
        .join(
            select_departures("forecast_date", "actual"),
            ["start_station_id", "forecast_date"],
            "left",
        )
        .join(
            select_departures("model_day", "repeated"),
            ["start_station_id", "model_day"],
            "left",
        )
        .fillna(0, ["actual", "repeated"])
    )
    return comparison.selectExpr(
        "sqrt(avg(pow(predicted_departures - actual, 2))) AS forecast_rmse",
        "sqrt(avg(pow(repeated - actual, 2))) AS baseline_rmse",
        "sum(predicted_departures) AS forecast_total",
        "sum(actual) AS actual_total",
    )


def write_forecast(
    demand: DataFrame, start_date: date, end_date: date, path: str
) -> DataFrame:
    """Publish the ``forecast`` and ``errors`` tables to a new folder and return the forecast."""
    spark = demand.sparkSession
    forecast = forecast_departures(demand, start_date, end_date)
    with Folder(spark, path).publishing() as staging:
        forecast.write.parquet(f"{staging}/forecast")
        staged_forecast = scan_parquet(spark, f"{staging}/forecast", forecast.schema)
        forecast_errors(staged_forecast, demand, start_date).write.parquet(
            f"{staging}/errors"
        )
    errors = scan_parquet(spark, f"{path}/errors").first().asDict()
    log.warning(
        "Forecast tested against what happened: %s (see %s/errors)", errors, path
    )
    return scan_parquet(spark, f"{path}/forecast", forecast.schema)
