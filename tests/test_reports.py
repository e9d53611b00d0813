"""Test reports against hand-computed expected rows."""

from datetime import date, datetime, timedelta

import pytest

from spokeflow.queries import demand, fleet, quality
from tests.comparison import assert_rows_equal
from tests.made_up import make_arrival, make_trip, write_data_folder

BASE_DATE = date(2019, 6, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(spark, write_data_folder(tmp_path, **tables))


def make_timestamp(time_str: str, day_offset: int = 0) -> datetime:
    return datetime.fromisoformat(f"{BASE_DATE + timedelta(day_offset)} {time_str}")


def make_ride(
    start: str, stop: str, src: int | None = 1, dst: int | None = 2, **overrides
) -> dict:
    times = {
        "starttime": str(make_timestamp(start)),
        "stoptime": str(make_timestamp(stop, int(stop < start))),
    }
    return make_trip(start_station_id=src, end_station_id=dst, **times | overrides)


def make_trip_on_day(day: int, **overrides) -> dict:
    return make_trip(starttime=f"2019-06-{day:02d} 08:00:00", **overrides)


@pytest.mark.parametrize(
    ("months", "strays", "days"), [([7], 0, 31), ([7, 8], 0, 62), ([7, 8], 1, 62)]
)
def test_low_volume_days_flags_every_day_of_missing_months(
    report, months, strays, days
):
    dates = [date(2019, 1, 1) + timedelta(offset) for offset in range(365)]
    counts = {day: strays if day.month in months else 20 for day in dates}
    rows = [
        make_trip(starttime=f"{day} 08:00:00")
        for day, count in counts.items()
        for _ in range(count)
    ]
    expected = [(day, strays, 20.0) for day in dates if day.month in months]
    assert len(expected) == days
    assert_rows_equal(report(demand.low_volume_days, trips=rows), expected)


def test_correction_audit_uses_first_receipt_and_ignores_redeliveries(report):
    redelivered_correction = [
        make_arrival(1, "2020-01-01"),
        make_arrival(2, "2020-01-02", tripduration=5),
        make_arrival(3, "2020-01-31", tripduration=5),
    ]
    redelivered_original = [
        make_arrival(4, "2020-01-01", bikeid=8),
        make_arrival(5, "2020-01-03", bikeid=8, gender=None),
        make_arrival(6, "2020-01-31", bikeid=8),
    ]
    assert_rows_equal(
        report(
            quality.correction_audit,
            trip_arrivals=redelivered_correction + redelivered_original,
        ),
        [("tripduration", 1, 0, 0, 86_400), ("gender", 1, 0, 1, 2 * 86_400)],
    )


@pytest.mark.parametrize("text", [None, "", "soon"])
def test_false_starts_without_valid_start_time_count_as_separate_rides(report, text):
    invalid_time_rows = [
        make_trip(starttime=text, end_station_id=1, tripduration=n)
        for n in (1, 2, 3, 4, 5, 5)
    ]
    rows = [*invalid_time_rows, make_trip(), make_trip(tripduration=601)]
    actual = report(fleet.bike_false_starts, trips=rows)
    assert_rows_equal(
        actual.select("bikeid", "ride_count", "false_starts"), [(7, 6, 5)]
    )


def test_redelivered_rows_are_attributed_to_earliest_landed_file(report):
    files = {("b.csv", 1): "112", ("a.csv", 2): "2233"}
    rows = [
        {"source_file": name, "landed_at": datetime(2021, month, 1), "bikeid": bike_id}
        for (name, month), bike_ids in files.items()
        for bike_id in bike_ids
    ]
    expected = [("b.csv", 3, 2, 1, 0), ("a.csv", 4, 1, 2, 1)]
    assert_rows_equal(
        report(quality.redelivered_rows_by_file, raw_trips=rows), expected
    )


def test_rides_chain_within_two_minutes_at_same_station(report):
    rows = [
        make_ride("08:00", "08:10", 1, 2),
        make_ride("08:12", "08:20", 2, 3),
        make_ride("08:22:01", "08:30", 3, 4),
        make_ride("08:30", "08:40", 5, 6),
        *[make_ride("08:40", "08:50", 6, 1)] * 2,
    ]
    expected = [
        (7, 1, make_timestamp("08:00"), make_timestamp("08:20"), 1, 3, 2),
        (7, 2, make_timestamp("08:30"), make_timestamp("08:50"), 5, 1, 2),
    ]
    assert_rows_equal(report(fleet.chained_rides, trips=rows), expected)


def test_peak_concurrency_uses_exclusive_stop_time_and_counts_overnight_trips(report):
    intervals = [
        ("08:00", "08:10"),
        ("08:10", "08:30"),
        ("08:20", "08:25"),
        ("23:50", "00:10"),
    ]
    rows = [
        make_ride(*interval, bikeid=bike_id)
        for bike_id, interval in enumerate(intervals)
    ] * 2
    expected = [
        (BASE_DATE, 2, make_timestamp("08:20")),
        (BASE_DATE + timedelta(1), 1, make_timestamp("00:00", 1)),
    ]
    assert_rows_equal(report(fleet.peak_concurrent_trips, trips=rows), expected)


def test_net_flow_reports_required_bikes_and_docks(report):
    rows = [
        make_ride("08:00", "08:10"),
        make_ride("09:00", "09:10"),
        *[make_ride("10:00", "10:10", 2, 1)] * 2,
    ]
    expected = [(1, BASE_DATE, 2, 1, -1, 2, 0), (2, BASE_DATE, 1, 2, 1, 0, 2)]
    assert_rows_equal(report(demand.station_net_flow, trips=rows), expected)


def test_relocation_requires_two_distinct_non_null_stations(report):
    routes = [(1, 2), (3, 2), (3, None), (4, 5), (5, 1)]
    rows = [
        make_ride(f"0{hour}:00", f"0{hour}:10", *route)
        for hour, route in enumerate(routes)
    ]
    assert_rows_equal(report(fleet.bike_relocations, trips=rows), [(2, 3, 2, 1)])
