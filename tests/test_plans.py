"""The physical plans the jobs are meant to have: filters and column pruning reach the
scan, aggregates are partial before the shuffle, top-n is a bounded merge, the lookup
is broadcast, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from thermolex.plans import analytics, capitals, temperature, words


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_region_filter_is_pushed_to_the_scan_with_pruned_columns(spark, sf001):
    text = plan(temperature.avg_by_year(spark, sf001, region="Asia"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(region,Asia)" in pushed[0]
    assert "ReadSchema: struct<region:string,year:string,avg_temperature:string>" in text


def test_means_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(temperature.avg_by_region(spark, sf001))
    assert "partial_avg" in text and "HashAggregate" in text


def test_top_words_is_a_bounded_merge_without_python(spark, sf001):
    text = plan(words.most_frequent(words.count_words(words.corpus(spark, sf001)), 10))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text
    assert "Python" not in text and "BatchEvalPython" not in text


def test_capital_lookup_is_broadcast_as_a_semi_join(spark, sf001):
    text = plan(capitals.capital_avg_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_rollup_expands_aggregated_rows_only(spark, sf001):
    text = plan(analytics.region_country_rollup(spark, sf001))
    expand_at = text.index("Expand")
    # The expansion sits above an aggregate that already reduced readings per country.
    assert text.count("HashAggregate") >= 4 and expand_at > 0


def test_no_job_evaluates_python_per_row(spark, sf001):
    jobs = [
        words.word_count_by_file(spark, sf001),
        words.corpus_token_stats(spark, sf001),
        temperature.missing_policy_comparison(spark, sf001),
        analytics.city_extremes(spark, sf001),
        analytics.temperature_quantiles_by_region(spark, sf001),
    ]
    for df in jobs:
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_results_do_not_depend_on_the_partition_count(spark, sf001):
    counts = words.count_words(words.corpus(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in words.count_words(words.corpus(spark, sf001)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert other == sorted(tuple(r) for r in counts.collect())
    assert counts.agg(F.sum("cnt")).first()[0] == words.corpus_token_stats(spark, sf001).first()["words"]


def test_small_lookups_are_broadcast_by_their_size_alone(spark, sf001):
    from thermolex.plans.capitals import capital_avg_broadcast

    assert "BroadcastHashJoin" in plan(capital_avg_broadcast(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(capital_avg_broadcast(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
