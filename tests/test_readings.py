"""Cleaning delivered readings: typing, quarantine reasons, the latest delivery winning,
upserts that can be replayed, and load-level reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import HEADER, reading, write_tables
from thermolex.operators import partitioning
from thermolex.plans import analytics, readings, series

R = reading
EARLY = dt.datetime(2001, 1, 10)
LATE = dt.datetime(2003, 6, 1)
# Made-up deliveries for the test, with deliberately broken dates and values.
ROWS = [
    HEADER,
    R("Asia", "Japan", "Tokyo", "2000", "2", "28", "41.0", loaded_at=EARLY, line_no=2),
    R("Asia", "Japan", "Tokyo", "2000", "2", "29", "-99", loaded_at=EARLY, line_no=3),
    R("Asia", "Japan", "Tokyo", "2001", "2", "29", "40.0", loaded_at=EARLY, line_no=4),  # no 29 February in 2001
    R("Asia", "Japan", "Tokyo", "201", "3", "1", "40.0", loaded_at=EARLY, line_no=5),  # three-digit year
    R("Asia", "Japan", "Tokyo", "2000", "3", "1", "M", loaded_at=EARLY, line_no=6),
    R("Asia", "Japan", "Tokyo", None, "3", None, None, loaded_at=EARLY, line_no=7),  # short line
    R("Asia", "Japan", "Tokyo", "2000", "2", "28", "43.0", file_name="incoming/b.csv", loaded_at=LATE, line_no=9),
    R("Asia", "Japan", "Tokyo", "2000", "2", "28", "43.0", file_name="incoming/b.csv", loaded_at=LATE, line_no=9),
    R("Asia", "Japan", "Osaka", " 2000 ", " 3 ", " 2 ", " 39.5", state=None, loaded_at=EARLY, line_no=8),
    R("North America", "Ostreva", "Athri", "2000", "3", "2", "20.0", state="AI", loaded_at=EARLY, line_no=10),
    R("North America", "Ostreva", "Athri", "2000", "3", "2", "21.0", state="KI", loaded_at=EARLY, line_no=11),
]


def test_every_row_is_typed_or_quarantined(spark, tmp_out):
    data = write_tables(spark, city_temps=ROWS)
    typed = readings.readings_typed(spark, data, out_dir=tmp_out)
    quarantined = spark.read.parquet(f"{tmp_out}/quarantine")
    assert typed.count() + quarantined.count() == len(ROWS)
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["bad_date", "bad_date", "bad_date", "bad_temperature", "header"]
    missing = typed.where("missing").collect()
    assert len(missing) == 1 and missing[0]["temp"] is None
    osaka = typed.where("city = 'Osaka'").first()
    assert osaka["reading_date"] == dt.date(2000, 3, 2) and osaka["temp"] == 39.5


def test_latest_delivery_wins_and_upsert_is_idempotent(spark, tmp_out):
    data = write_tables(spark, city_temps=ROWS)
    first = sorted(tuple(r) for r in readings.readings_latest(spark, data, table_dir=tmp_out).collect())
    again = sorted(tuple(r) for r in readings.readings_latest(spark, data, table_dir=tmp_out).collect())
    assert first == again
    tokyo = {r[4]: r[5] for r in first if r[3] == "Tokyo"}
    assert tokyo == {dt.date(2000, 2, 28): 43.0, dt.date(2000, 2, 29): None}
    # A null state and two different states are three different cities.
    assert len([r for r in first if r[3] == "Athri"]) == 2


@pytest.mark.parametrize("unit", ["year", "month"])
def test_upsert_of_a_later_load_replaces_only_its_keys(spark, tmp_out, unit):
    data = write_tables(spark, city_temps=ROWS)
    readings.readings_latest(spark, data, table_dir=tmp_out, partition_unit=unit)
    fix = [R("Asia", "Japan", "Osaka", "2000", "3", "2", "38.0", file_name="incoming/c.csv", loaded_at=LATE)]
    update = write_tables(spark, city_temps=fix)
    merged = {(r["city"], r["reading_date"]): r["temp"] for r in readings.readings_latest(
        spark, update, table_dir=tmp_out, partition_unit=unit).collect()}
    assert merged[("Osaka", dt.date(2000, 3, 2))] == 38.0
    assert merged[("Tokyo", dt.date(2000, 2, 28))] == 43.0
    stale = [R("Asia", "Japan", "Osaka", "2000", "3", "2", "30.0", file_name="incoming/a.csv", loaded_at=EARLY)]
    older = write_tables(spark, city_temps=stale)
    merged = {(r["city"], r["reading_date"]): r["temp"] for r in readings.readings_latest(
        spark, older, table_dir=tmp_out, partition_unit=unit).collect()}
    assert merged[("Osaka", dt.date(2000, 3, 2))] == 38.0


def test_load_reports(spark):
    data = write_tables(spark, city_temps=ROWS)
    rejects = {(r["file_name"], r["loaded_at"]): r for r in readings.reading_rejects_by_file(spark, data).collect()}
    a = rejects[("incoming/a.csv", EARLY)]
    assert (a["rows"], a["header"], a["bad_date"], a["bad_temperature"], a["sentinel"]) == (9, 0, 3, 1, 1)
    conflicts = readings.conflicting_readings(spark, data).collect()
    assert [(r["city"], r["n_rows"], r["n_values"], r["latest_t"]) for r in conflicts] == [("Tokyo", 3, 2, 43.0)]
    late = {r["file_name"]: (r["late_rows"], r["max_delay_days"]) for r in readings.late_loaded_readings(spark, data).collect()}
    assert late == {"incoming/b.csv": (2, (dt.date(2003, 6, 1) - dt.date(2000, 2, 28)).days)}


def test_current_reading_analyses(spark):
    data = write_tables(spark, city_temps=ROWS)
    extremes = {r["city"]: r for r in analytics.city_extremes(spark, data).collect()}
    assert extremes["Tokyo"]["max_temp"] == 43.0 and extremes["Tokyo"]["min_date"] == dt.date(2000, 2, 28)
    coverage = {r["city"]: r for r in analytics.city_reading_coverage(spark, data).collect()}
    assert (coverage["Tokyo"]["days_valid"], coverage["Tokyo"]["days_missing"]) == (1, 1)
    assert coverage["Tokyo"]["coverage"] == 0.5
    gaps = {r["city"]: (r["longest_gap_days"], r["gap_start"]) for r in analytics.reading_gaps_by_city(spark, data).collect()}
    assert gaps["Tokyo"] == (0, None)
    rollup = {(r["level"], r["region"], r["country"]): r["n_days"] for r in analytics.region_country_rollup(spark, data).collect()}
    assert rollup[("all", None, None)] == rollup[("region", "Asia", None)] + rollup[("region", "North America", None)]


def test_gaps_and_quantiles(spark):
    days = [1, 2, 5, 6, 10, 13]
    rows = [R("Asia", "Japan", "Kobe", "2000", "1", str(d), str(float(d))) for d in days]
    data = write_tables(spark, city_temps=rows)
    gap = analytics.reading_gaps_by_city(spark, data).first()
    assert (gap["longest_gap_days"], gap["gap_start"]) == (3, dt.date(2000, 1, 7))
    q = analytics.temperature_quantiles_by_region(spark, data).first()
    assert (q["p25"], q["p50"], q["p75"], q["n_days"]) == (2.0, 5.0, 10.0, 6)
    median = analytics.approx_median_by_city(spark, data).first()
    assert median["n_days"] == 6 and median["median_temp"] in (5.0, 6.0)


def test_analyses_reuse_a_stored_current_table(spark, tmp_out):
    data = write_tables(spark, city_temps=ROWS)
    stored = readings.readings_latest(spark, data, table_dir=tmp_out)
    from_table = sorted(tuple(r) for r in analytics.avg_by_country(spark, data, readings=stored).collect())
    from_raw = sorted(tuple(r) for r in analytics.avg_by_country(spark, data).collect())
    assert from_table == from_raw


def test_large_tables_are_cleaned_in_more_tasks(spark, monkeypatch):
    assert partitioning.tasks_for(spark.range(1000), 10) == 100
    monkeypatch.setattr(readings, "tasks_for", lambda rows: partitioning.tasks_for(rows, 1))
    rows = [reading("Asia", "Japan", "Tokyo", "2001", "1", str(i), "41.5", line_no=i) for i in range(1, 31)]
    assert readings.delivered(spark, write_tables(spark, city_temps=rows)).rdd.getNumPartitions() == 30


def test_tasks_that_sort_readings_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "tasks_for", lambda rows: 30)
    rows = [reading("Asia", "Japan", f"City {i}", "2001", "1", "1", "41.5", line_no=i) for i in range(1, 301)]
    data = write_tables(spark, city_temps=rows)
    assert readings.current_readings(spark, data).rdd.getNumPartitions() == 30


def test_scans_hand_on_the_rows_of_very_large_tables_without_holding_them(spark, monkeypatch):
    # Beyond 200 tasks, Spark gathers all rows of a scan's task in memory before it writes them.
    for module in (partitioning, readings):
        monkeypatch.setattr(module, "tasks_for", lambda rows: 300)
    data = write_tables(spark, city_temps=ROWS)
    assert readings.delivered(spark, data).rdd.getNumPartitions() == 200
    assert readings.typed_by_day(spark, data).rdd.getNumPartitions() == 300


def test_windows_over_a_city_grow_in_tasks_too(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "tasks_for", lambda rows: 30)
    rows = [reading("Asia", "Japan", f"City {i}", "2001", "1", "1", "41.5", line_no=i) for i in range(1, 301)]
    data = write_tables(spark, city_temps=rows)
    by_city = series.fill_gaps(analytics.present_by_city(spark, data), 7)
    assert by_city.rdd.getNumPartitions() == 30 and by_city.count() == 300


def test_a_large_load_is_merged_in_equal_shares(spark, tmp_out):
    rows = [reading("Asia", "Japan", "Tokyo", "2001", "1", str(i), "41.5", line_no=i) for i in range(1, 31)]
    typed = readings.typed_rows(readings.delivered(spark, write_tables(spark, city_temps=[*rows, *ROWS])))
    merged = readings.merge_latest(spark, tmp_out, typed, tasks=10)
    # One year's rows come from several tasks, each with a file of its own.
    assert len({r.name for r in merged.where("year(reading_date) = 2001").select(F.input_file_name().alias("name")).collect()}) > 5
    expected = readings.latest_readings(typed).select(*merged.columns)
    assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))
