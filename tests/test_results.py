"""What results promise besides their rows: order, side tables and the error of estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.tables import write_tables
from thermolex.plans import analytics, capitals, steps
from thermolex.sources.tables import read_city_temps


def test_sorted_results_keep_their_order(spark, sf001):
    years = [r.year for r in steps.sort_key_desc(spark, sf001).collect()]
    assert len(years) > 5 and years == sorted(years, reverse=True)
    found = [r.word for r in steps.sort_key_asc(spark, sf001).collect()]
    assert len(found) > 1000 and found == sorted(found, key=str.encode)


def test_dropped_lookup_rows_are_kept_with_their_reason(spark, tmp_out):
    rows = [("country", "capital"), ("Spain", " Madrid"), ("Spain", "Madrid"), ("Peru", None), ("Peru", "Lima"), ("Chad", "  ")]
    clean = capitals.capital_list_clean(spark, write_tables(spark, capital_list=rows), out_dir=tmp_out)
    assert sorted(tuple(r) for r in clean.collect()) == [("Peru", "Lima", 1), ("Spain", "Madrid", 1)]
    dropped = sorted(r.reason for r in spark.read.parquet(f"{tmp_out}/dropped").collect())
    assert dropped == ["header", "no_capital", "no_capital", "repeat"]


def test_estimated_numbers_of_cities_are_close(spark, sf001):
    names = read_city_temps(spark, sf001).where("region is distinct from 'Region'").groupBy("country")
    exact = {r.country: r.n for r in names.agg(F.count_distinct("city").alias("n")).collect()}
    found = {r.country: r.cities for r in analytics.approx_distinct_cities_by_country(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[c] - n) <= max(1, 0.05 * n) for c, n in exact.items())
