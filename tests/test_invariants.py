"""Relations that must hold between jobs on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from thermolex.plans import analytics, capitals, temperature, words
from thermolex.plans.temperature import delivered_rows
from thermolex.sources.tables import read_city_temps


def as_dict(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


def test_search_and_top_words_agree_with_the_count(spark, sf001, tmp_out):
    counts = as_dict(words.word_count(spark, sf001, out_dir=tmp_out + "-count"))
    hits = as_dict(words.word_search(spark, sf001, terms=["the", "und", "les", "america", "zzzz"], out_dir=tmp_out + "-s"))
    assert hits and all(counts[w] == c for w, c in hits.items()) and "zzzz" not in hits
    top = [tuple(r) for r in words.top_words(spark, sf001, n=10, out_dir=tmp_out + "-top").collect()]
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert top == expected


def test_per_file_counts_sum_to_the_totals(spark, sf001):
    totals = as_dict(words.count_words(words.corpus(spark, sf001)))
    per_file = words.word_count_by_file(spark, sf001).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert as_dict(per_file) == totals
    lower_first = words.word_count_lower_first(spark, sf001).agg(F.sum("cnt")).first()[0]
    assert lower_first == sum(totals.values())


def test_name_join_and_broadcast_join_give_the_same_means(spark, sf001):
    by_name = sorted(tuple(r) for r in capitals.capital_avg_by_name(spark, sf001).collect())
    broadcast = sorted(tuple(r) for r in capitals.capital_avg_broadcast(spark, sf001).collect())
    assert by_name and by_name == broadcast


def test_policies_agree_where_nothing_is_missing(spark, sf001):
    raw = read_city_temps(spark, sf001)
    rows = delivered_rows(raw)
    clean_cities = (
        rows.groupBy("country", "city")
        .agg(F.count_if(F.col("t").isNull() | (F.col("t") == -99.0)).alias("bad"))
        .where("bad = 0")
        .select("country", "city")
    )
    clean = raw.join(clean_cities, ["country", "city"], "left_semi")
    means = [
        {r["region"]: r["avg_temp"] for r in temperature.region_means(clean, policy).collect()}
        for policy in ("drop", "keep_sentinel", "zero_fill")
    ]
    assert means[0] and means[0].keys() == means[1].keys() == means[2].keys()
    for region in means[0]:
        assert math.isclose(means[0][region], means[1][region]) and math.isclose(means[0][region], means[2][region])


def test_rollup_levels_add_up(spark, sf001):
    rows = analytics.region_country_rollup(spark, sf001).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r["level"], []).append(r)
    total = by_level["all"][0]["n_days"]
    assert total == sum(r["n_days"] for r in by_level["region"]) == sum(r["n_days"] for r in by_level["country"])
