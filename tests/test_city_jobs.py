"""Jobs on cities and their readings against plain Python over the same rows: record highs in
streams cut in different ways, climate groups, forecasts, and what was known when."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.tables import reading, write_tables
from thermolex.plans import analytics, cities, history, readings, series, steps
from thermolex.sources.tables import CITY_TEMPS_SCHEMA, read_city_temps
from thermolex.streaming import records

R = reading
DAY = dt.timedelta(days=1)


def plain_records(rows) -> dict:
    """Record-setting loads of (city, load, temp) rows, load by load."""
    loads = defaultdict(dict)
    for city, load, temp in rows:
        loads[city][load] = max(temp, loads[city].get(load, temp))
    found = {}
    for city, highs in loads.items():
        best = None
        for load in sorted(highs):
            if best is None or highs[load] > best:
                found[city, load] = (highs[load], best)
                best = highs[load]
    return found


def stream_records(spark, pieces) -> dict:
    base = tempfile.mkdtemp(prefix="stream-records-")
    for i, piece in enumerate(pieces):
        piece.write.parquet(f"{base}/landing/piece-{i:04d}")
        records.start_record_highs_stream(spark, f"{base}/landing/*/*.parquet", f"{base}/records", f"{base}/ckpt").awaitTermination()
    found = records.read_record_highs(spark, f"{base}/records").collect()
    assert len({(r.country, r.state, r.city, r.loaded_at) for r in found}) == len(found)
    return {((r.country, r.state, r.city), r.loaded_at): (r.temp, r.previous) for r in found}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_record_highs_do_not_depend_on_how_loads_are_cut(spark, scale):
    table = read_city_temps(spark, f"{data_root()}/{scale}").checkpoint()
    typed = readings.typed_rows(table).where("not missing").collect()
    want = plain_records(((r.country, r.state, r.city), r.loaded_at, r.temp) for r in typed)
    loads = sorted(r[0] for r in table.select("loaded_at").distinct().collect())
    middle = loads[len(loads) // 2]
    # The middle load arrives in two pieces, in different batches.
    odd_line = F.col("line_no") % 2 == 1
    early = (F.col("loaded_at") < middle) | ((F.col("loaded_at") == middle) & odd_line)
    assert stream_records(spark, [table]) == want
    assert stream_records(spark, [table.where(early), table.where(~early)]) == want


def test_a_record_is_raised_by_a_later_piece_of_its_load(spark):
    first, second = dt.datetime(2001, 1, 5), dt.datetime(2001, 2, 5)
    day = lambda d, temp, load: R("Asia", "Japan", "Kobe", "2001", "1", str(d), temp, loaded_at=load)
    pieces = [[day(1, "5", first), day(2, "n/a", first)], [day(3, "4", second)], [day(4, "7.5", second), day(5, "-99", second)]]
    tables = [spark.createDataFrame(p, CITY_TEMPS_SCHEMA) for p in pieces]
    kobe = ("Japan", None, "Kobe")
    assert stream_records(spark, tables) == {(kobe, first): (5.0, None), (kobe, second): (7.5, 5.0)}


def current_rows(spark, scale: str) -> dict:
    rows = readings.current_readings(spark, f"{data_root()}/{scale}").where("not missing").collect()
    return {(r.country, r.state, r.city, r.reading_date): r.temp for r in rows}


def profiles_of(rows: dict) -> dict:
    months = defaultdict(lambda: defaultdict(list))
    for (*city, day), temp in rows.items():
        months[tuple(city)][day.month].append(temp)
    return {c: [sum(m[i]) / len(m[i]) for i in range(1, 13)] for c, m in months.items() if len(m) == 12}


@pytest.mark.parametrize("scale, k", [("sf0.01", 7), ("odd", 4)])
def test_climate_groups_are_settled(spark, scale, k):
    profiles = profiles_of(current_rows(spark, scale))
    rows = cities.city_climate_groups(spark, f"{data_root()}/{scale}", k=k).collect()
    groups = {(r.country, r.state, r.city): r.group for r in rows}
    assert len(rows) == len(groups) and groups.keys() == profiles.keys() and len(set(groups.values())) == k
    members = defaultdict(list)
    for city, group in groups.items():
        members[group].append(profiles[city])
    centres = {g: [sum(m) / len(own) for m in zip(*own)] for g, own in members.items()}
    for r in rows:
        away = {g: math.dist(profiles[r.country, r.state, r.city], c) for g, c in centres.items()}
        assert math.isclose(r.distance, away[r.group], rel_tol=1e-6, abs_tol=1e-6)
        assert all(other >= 0.99 * away[r.group] for other in away.values())


def test_few_profiles_give_a_group_each(spark):
    rows = [(f"c{i}", None, f"t{i}", [float(i % 3)] * 12) for i in range(9)]
    table = spark.createDataFrame(rows, "country string, state string, city string, profile array<double>")
    found = cities.settled_groups(table, 7).collect()
    assert len({r.group for r in found}) == 3 and all(r.distance == 0 for r in found)
    assert len({(r.group, r.profile[0]) for r in found}) == 3
    assert cities.settled_groups(table.limit(0), 7).count() == 0


def test_forecast_uses_the_past_only_and_beats_monthly_means(spark):
    rows = current_rows(spark, "sf0.01")
    found = series.daily_temperature_forecast(spark, f"{data_root()}/sf0.01").collect()
    months, every = defaultdict(list), defaultdict(list)
    for (*city, day), temp in rows.items():
        if day.year < 2021:
            months[*city, day.month].append(temp)
            every[tuple(city)].append(temp)
    mean = lambda values: sum(values) / len(values)
    assert len(found) == 365 * len(every)
    for r in found:
        city = (r.country, r.state, r.city)
        assert math.isclose(r.usual, mean(months.get((*city, r.day.month)) or every[city]), rel_tol=1e-9, abs_tol=1e-9)
        assert r.actual == rows.get((*city, r.day)) and r.predicted is not None
    measured = [r for r in found if r.actual is not None]
    assert len(measured) >= 100
    assert sum(abs(r.predicted - r.actual) for r in measured) < sum(abs(r.usual - r.actual) for r in measured)


def test_forecast_of_a_leap_year_and_across_new_year(spark):
    past = [R("Asia", "Japan", "Kobe", "1999", "12", str(d), str(d)) for d in (30, 31)] + [R("Asia", "Japan", "Kobe", "1996", "2", "29", "9")]
    found = series.daily_temperature_forecast(spark, write_tables(spark, city_temps=past), year=2000, around=1)
    days = {r.day: r for r in found.collect()}
    assert len(days) == 366 and days[dt.date(2000, 1, 1)].predicted == 31 and days[dt.date(2000, 12, 30)].predicted == 30.5
    assert days[dt.date(2000, 3, 1)].predicted == 9 and days[dt.date(2000, 6, 1)].predicted == days[dt.date(2000, 6, 1)].usual


def test_gaps_and_heat_waves_of_random_series(spark):
    rng = random.Random(6)
    start, temps = dt.date(2003, 1, 1), {}
    for city in ("Kobe", "Osaka"):
        for i in range(500):
            if rng.random() < 0.7:
                temps[city, start + i * DAY] = float(rng.choice([20, 21, 22, 30, 30, 30, 31]) if i % 50 < 9 else rng.randint(0, 15))
    rows = [R("Asia", "Japan", city, str(d.year), str(d.month), str(d.day), str(t)) for (city, d), t in temps.items()]
    data = write_tables(spark, city_temps=rows)
    filled = {(r.city, r.day): (r.temp, r.filled) for r in series.daily_series_filled(spark, data, max_gap=2).collect()}
    want = {key: (temp, False) for key, temp in temps.items()}
    for city, day in temps:
        for gap in (1, 2):
            after = temps.get((city, day + (gap + 1) * DAY))
            if after is not None and not any((city, day + i * DAY) in temps for i in range(1, gap + 1)):
                for i in range(1, gap + 1):
                    want[city, day + i * DAY] = (temps[city, day] + (after - temps[city, day]) * i / (gap + 1), True)
    assert filled.keys() == want.keys()
    assert all(filled[k][1] == want[k][1] and math.isclose(filled[k][0], want[k][0], abs_tol=1e-9) for k in want)
    waves = {}
    for city in ("Kobe", "Osaka"):
        own = sorted(t for (c, _), t in temps.items() if c == city)
        limit = next(t for t in own if 100 * sum(x <= t for x in own) >= 80 * len(own))
        run = []
        for i in range(502):
            day = start + i * DAY
            if temps.get((city, day), -1) >= limit:
                run.append(day)
            elif run:
                if len(run) >= 3:
                    waves[city, run[0]] = (len(run), max(temps[city, d] for d in run))
                run = []
    got = series.heat_waves_by_city(spark, data, percent=80).collect()
    assert {(r.city, r.start_date): (r.days, r.max_temp) for r in got} == waves and waves


def test_history_gives_back_every_earlier_report(spark):
    folder = f"{data_root()}/sf0.001"
    kept = history.readings_history(spark, folder)
    typed = readings.typed_rows(read_city_temps(spark, folder))
    columns = [*readings.NATURAL_KEY, *history.VALUES]
    for moment in ("1999-06-01 00:00:00", "2010-01-15 12:00:00", "2030-01-01 00:00:00"):
        then = readings.latest_readings(typed.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")))
        known = history.readings_as_of(kept, moment)
        assert known.exceptAll(then.select(*columns)).isEmpty() and then.select(*columns).exceptAll(known).isEmpty()


def test_repaired_names_join_cities_and_change_nothing_else(spark, tmp_out):
    folder = f"{data_root()}/sf0.01"
    repairs = {(r.country, r.state, r.city): r.proper_city for r in cities.city_name_repairs(spark, folder, out_dir=tmp_out).collect()}
    raw, fixed = read_city_temps(spark, folder), spark.read.parquet(f"{tmp_out}/readings")
    assert repairs and fixed.columns == raw.columns
    place = raw.columns.index("city")
    named = lambda r: (*r[:place], repairs.get((r.country, r.state, r.city), r.city) if r.region != "Region" else r.city, *r[place + 1 :])
    assert sorted(map(repr, map(named, raw.collect()))) == sorted(repr(tuple(r)) for r in fixed.collect())


def test_skipped_rows_are_counted_and_stored(spark, tmp_out):
    rows = [R("Asia", "Japan", "Kobe", "2000", "1", str(i), t) for i, t in enumerate(["1.5", "n/a", None, "-99", "M", ""], 1)]
    kept = steps.drop_unparsable(spark, write_tables(spark, city_temps=rows), out_dir=tmp_out)
    assert sorted(r.t for r in kept.collect()) == [-99.0, 1.5]
    assert spark.read.parquet(os.path.join(tmp_out, "skipped")).first().skipped == 4


def test_suspect_readings_need_enough_readings_and_spread(spark):
    day = lambda city, d, temp: R("Asia", "Japan", city, "2000", "1", str(d), str(temp))
    rows = [day("Kobe", d, 10 + d % 2) for d in range(1, 31)] + [day("Kobe", 31, -40)]
    rows += [day("Osaka", d, 5) for d in range(1, 32)] + [day("Nara", d, d % 2) for d in range(1, 20)] + [day("Nara", 20, 99)]
    found = series.suspect_readings(spark, write_tables(spark, city_temps=rows)).collect()
    assert [(r.city, r.temp) for r in found] == [("Kobe", -40.0)] and found[0].deviation < -5
    assert series.suspect_readings(spark, write_tables(spark)).count() == analytics.avg_by_country(spark, write_tables(spark)).count() == 0
