"""Temperature jobs on hand-made readings: the three missing-value policies, the three
meanings of a capital's mean, and the report sentence."""

from __future__ import annotations

import math

from tests.tables import HEADER, reading, write_tables
from thermolex.plans import batch, capitals, temperature

R = reading
# Made-up readings and lookup rows for the test; the temperatures are not real data.
READINGS = [
    HEADER,
    R("Europe", "Spain", "Madrid", "1999", "1", "1", "40.0"),
    R("Europe", "Spain", "Madrid", "2000", "1", "1", "50.0"),
    R("Europe", "Spain", "Madrid", "2000", "1", "2", "-99"),
    R("Europe", "Spain", "Barcelona", "2000", "1", "1", "60.0"),
    R("Europe", "Spain", "Barcelona", "2000", "1", "2", "n/a"),
    R("Europe", "Spain", "Bilbao", "2000", "1", "1", "-99"),
    R("Europe", "United Kingdom", "London", "2001", "1", "1", "45.0"),
    R("Asia", "Japan", "Tokyo", "1999", "1", "1", "42.0"),
    R("Asia", "Japan", "Tokyo", "2000", "1", "1", "46.0"),
    R("Asia", "Japan", "Osaka", "2000", "1", "1", "-99"),
    R("Asia", "Japan", "Osaka", "2000", "1", "2", "n/a"),
    R("North America", "Canada", "London", "2001", "1", "1", "20.0"),
    R("North America", "Jamaica", "Kingston", "2001", "1", "1", "80.5"),
]
CAPITALS = [
    ("country", "capital"),
    ("Spain", "Madrid"),
    ("United Kingdom", "London"),
    ("Japan", "Tokyo"),
    ("Jamaica", "Kingston"),
    ("Norfolk Island", "Kingston"),
    ("France", "Paris"),
]


def table(spark, rows=READINGS, caps=CAPITALS):
    return write_tables(spark, city_temps=rows, capital_list=caps)


def pairs(df):
    return {tuple(r)[:-1] if len(r) > 2 else r[0]: r[-1] for r in df.collect()}


def assert_means(df, expected):
    got = {tuple(r[:-1]) if len(r) > 2 else r[0]: r[-1] for r in df.collect()}
    assert set(got) == set(expected), (got, expected)
    for key, value in expected.items():
        if value is None:
            assert got[key] is None, (key, got[key])
        else:
            assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-4), (key, got[key], value)


def test_region_policies(spark, tmp_out):
    data = table(spark)
    assert_means(temperature.avg_by_region(spark, data), {"Asia": 44.0, "Europe": 48.75, "North America": 50.25})
    assert_means(
        temperature.avg_by_region_keep_sentinel(spark, data, out_dir=tmp_out),
        {"Asia": -11 / 3, "Europe": -0.5, "North America": 50.25},
    )
    assert_means(
        temperature.avg_by_region_zero_fill(spark, data), {"Asia": 88 / 3, "Europe": 39.0, "North America": 50.25}
    )


def test_year_policies_and_order(spark, tmp_out):
    data = table(spark)
    assert_means(temperature.avg_by_year(spark, data, region="Asia"), {1999: 42.0, 2000: 46.0})
    assert_means(temperature.avg_by_year_keep_sentinel(spark, data, region="Asia", out_dir=tmp_out), {1999: 42.0, 2000: -26.5})
    lines = []
    import os
    for f in sorted(os.listdir(tmp_out)):
        if f.startswith("part-"):
            lines += open(os.path.join(tmp_out, f)).read().splitlines()
    assert lines == ["1999\t42.0", "2000\t-26.5"]
    zero = temperature.avg_by_year_zero_fill(spark, data, region="Asia").collect()
    assert [(r["year"], r["avg_temp"]) for r in zero] == [(2000, 23.0), (1999, 42.0)]


def test_city_policies(spark, tmp_out):
    data = table(spark)
    assert_means(temperature.avg_by_city(spark, data, country="Spain"), {"Barcelona": 60.0, "Madrid": 45.0})
    assert_means(
        temperature.avg_by_city_keep_sentinel(spark, data, country="Spain", out_dir=tmp_out),
        {"Barcelona": 60.0, "Bilbao": -99.0, "Madrid": -3.0},
    )
    assert_means(
        temperature.avg_by_city_zero_fill(spark, data, country="Spain"),
        {"Barcelona": 30.0, "Bilbao": None, "Madrid": 45.0},
    )
    assert temperature.avg_by_city(spark, data, country="Nowhere").count() == 0


def test_policy_comparison_agrees_with_the_single_policy_jobs(spark):
    data = table(spark)
    rows = {r["region"]: r for r in temperature.missing_policy_comparison(spark, data).collect()}
    assert math.isclose(rows["Asia"]["avg_drop"], 44.0)
    assert math.isclose(rows["Asia"]["avg_keep_sentinel"], -11 / 3)
    assert math.isclose(rows["Asia"]["avg_zero_fill"], 88 / 3)
    assert (rows["Asia"]["n_valid"], rows["Asia"]["n_sentinel"], rows["Asia"]["n_unparsable"]) == (2, 1, 1)
    na = rows["North America"]
    assert na["avg_drop"] == na["avg_keep_sentinel"] == na["avg_zero_fill"] == 50.25


def test_capital_joins_keep_their_meanings(spark, tmp_out):
    data = table(spark)
    assert_means(
        capitals.capital_avg_exact(spark, data, out_dir=tmp_out),
        {("Jamaica", "Kingston"): 80.5, ("Japan", "Tokyo"): 44.0, ("Spain", "Madrid"): -3.0,
         ("United Kingdom", "London"): 45.0},
    )
    with_capital = sorted(tuple(r) for r in capitals.country_avg_with_capital(spark, data).collect())
    assert [(c, cap) for c, _, cap in with_capital] == [("Jamaica", "Kingston"), ("Japan", "Tokyo"), ("Spain", "Madrid")]
    assert math.isclose(dict((c, m) for c, m, _ in with_capital)["Japan"], 88 / 3)
    by_name = {
        ("Kingston", "Jamaica"): 80.5, ("London", "Canada"): 20.0, ("London", "United Kingdom"): 45.0,
        ("Madrid", "Spain"): 45.0, ("Tokyo", "Japan"): 44.0,
    }
    assert_means(capitals.capital_avg_by_name(spark, data), by_name)
    assert_means(capitals.capital_avg_broadcast(spark, data), by_name)


def test_capital_report_sentences(spark):
    data = table(spark)
    rows = {(r["city"], r["country"]): r for r in capitals.capital_report(spark, data, min_year=2000).collect()}
    assert {k: r["avg_temp"] for k, r in rows.items()} == {
        ("Kingston", "Jamaica"): 80.5, ("London", "Canada"): 20.0, ("London", "United Kingdom"): 45.0,
        ("Madrid", "Spain"): 50.0, ("Tokyo", "Japan"): 46.0,
    }
    assert rows[("Madrid", "Spain")]["output"] == "Madrid is the capital of Spain and its average temperature is 50.0"


def test_lookup_checks(spark, tmp_out):
    data = table(spark)
    missing = sorted(tuple(r) for r in capitals.capitals_without_readings(spark, data).collect())
    assert missing == [("France", "Paris"), ("Norfolk Island", "Kingston"), ("country", "capital")]
    without = sorted(tuple(r) for r in capitals.countries_without_capital(spark, data).collect())
    assert without == [("Canada", 1)]
    namesakes = sorted(tuple(r) for r in capitals.namesake_capital_cities(spark, data).collect())
    # Kingston is Jamaica's own capital too, so it is no namesake there.
    assert namesakes == [("Canada", "London", "United Kingdom")]
    clean = sorted(tuple(r) for r in capitals.capital_list_clean(spark, data, out_dir=tmp_out).collect())
    assert ("country", "capital", 1) not in clean and len(clean) == 6


def test_deliberate_edge_rows(spark):
    rows = READINGS + [
        HEADER,  # a repeated header line
        R("Asia", "Japan", "Tokyo", None, "1", None, None),  # a short line
        R("Asia", "Japan", "Tokyo", "2000", "1", "3", ""),  # an empty last field
        R("Asia", "Japan", "Tokyo", "2000", "1", "4", "-99.5"),  # only exactly -99 is missing
        R("Asia", "Japan", "Tokyo", "2000", "1", "5", " 48 "),  # white space around a number
    ]
    caps = CAPITALS + [("Korea, South", "Seoul")]
    data = table(spark, rows, caps)
    assert_means(temperature.avg_by_region(spark, data), {
        "Asia": (42.0 + 46.0 - 99.5 + 48.0) / 4, "Europe": 48.75, "North America": 50.25,
    })
    zero = {r["region"]: r["avg_temp"] for r in temperature.avg_by_region_zero_fill(spark, data).collect()}
    assert math.isclose(zero["Asia"], (42.0 + 46.0 + 0.0 - 99.5 + 48.0 + 0.0 + 0.0) / 7)
    lookup = {tuple(r)[:2] for r in capitals.capital_list_clean(spark, data, out_dir=None).collect()}
    assert ("Korea, South", "Seoul") in lookup


def test_temperature_reports_batch(spark, tmp_out):
    data = table(spark)
    rows = {(r["report"], r["name"]): r["avg_temp"] for r in batch.temperature_reports_batch(
        spark, data, region="Asia", country="Spain", min_year=2000, out_dir=tmp_out).collect()}
    assert rows[("region", "Asia")] == 44.0
    assert rows[("year", "2000")] == 46.0
    assert rows[("city", "Madrid")] == 45.0
    assert rows[("capital", "Madrid, Spain")] == 50.0
    assert len([k for k in rows if k[0] == "capital"]) == 5
    import os
    import shutil

    stamp = os.path.getmtime(os.path.join(tmp_out, "report=region"))
    # Losing one report's folder makes a rerun rebuild that report alone.
    shutil.rmtree(os.path.join(tmp_out, "report=city"))
    again = {(r["report"], r["name"]): r["avg_temp"] for r in batch.temperature_reports_batch(
        spark, data, region="Asia", country="Spain", min_year=2000, out_dir=tmp_out).collect()}
    assert again == rows
    assert os.path.getmtime(os.path.join(tmp_out, "report=region")) == stamp
