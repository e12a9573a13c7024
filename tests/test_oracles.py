"""Every job with an SQL statement of its result returns exactly the rows DuckDB
computes from the same tables, at the sf0.01 scale and on the copy with odd rows
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_views, rows_of_duck, rows_of_spark
from thermolex.plans import (
    analytics,
    batch,
    capitals,
    cities,
    history,
    readings,
    saved_counts,
    series,
    steps,
    temperature,
    vocabulary,
    words,
)

CASES = {
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_search": (words.word_search, words.WORD_SEARCH_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "word_count_lower_first": (words.word_count_lower_first, words.WORD_COUNT_LOWER_FIRST_SQL),
    "word_search_lower_first": (words.word_search_lower_first, words.WORD_SEARCH_LOWER_FIRST_SQL),
    "top_words_lower_first": (words.top_words_lower_first, words.TOP_WORDS_LOWER_FIRST_SQL),
    "word_count_by_file": (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    "word_document_frequency": (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    "word_search_by_file": (words.word_search_by_file, words.WORD_SEARCH_BY_FILE_SQL),
    "word_count_by_arrival_month": (words.word_count_by_arrival_month, words.WORD_COUNT_BY_ARRIVAL_MONTH_SQL),
    "top_words_per_file": (words.top_words_per_file, words.TOP_WORDS_PER_FILE_SQL),
    "word_variant_counts": (words.word_variant_counts, words.WORD_VARIANT_COUNTS_SQL),
    "corpus_token_stats": (words.corpus_token_stats, words.CORPUS_TOKEN_STATS_SQL),
    "merge_saved_word_counts": (saved_counts.merge_saved_word_counts, saved_counts.MERGE_SAVED_WORD_COUNTS_SQL),
    "top_words_from_saved_counts": (
        saved_counts.top_words_from_saved_counts, saved_counts.TOP_WORDS_FROM_SAVED_COUNTS_SQL),
    "word_count_incremental": (saved_counts.word_count_incremental, saved_counts.WORD_COUNT_INCREMENTAL_SQL),
    "word_reports_batch": (batch.word_reports_batch, batch.WORD_REPORTS_BATCH_SQL),
    "avg_by_region": (temperature.avg_by_region, temperature.AVG_BY_REGION_SQL),
    "avg_by_region_keep_sentinel": (
        temperature.avg_by_region_keep_sentinel, temperature.AVG_BY_REGION_KEEP_SENTINEL_SQL),
    "avg_by_region_zero_fill": (temperature.avg_by_region_zero_fill, temperature.AVG_BY_REGION_ZERO_FILL_SQL),
    "avg_by_year": (temperature.avg_by_year, temperature.AVG_BY_YEAR_SQL),
    "avg_by_year_keep_sentinel": (temperature.avg_by_year_keep_sentinel, temperature.AVG_BY_YEAR_KEEP_SENTINEL_SQL),
    "avg_by_year_zero_fill": (temperature.avg_by_year_zero_fill, temperature.AVG_BY_YEAR_ZERO_FILL_SQL),
    "avg_by_city": (temperature.avg_by_city, temperature.AVG_BY_CITY_SQL),
    "avg_by_city_keep_sentinel": (temperature.avg_by_city_keep_sentinel, temperature.AVG_BY_CITY_KEEP_SENTINEL_SQL),
    "avg_by_city_zero_fill": (temperature.avg_by_city_zero_fill, temperature.AVG_BY_CITY_ZERO_FILL_SQL),
    "missing_policy_comparison": (temperature.missing_policy_comparison, temperature.MISSING_POLICY_COMPARISON_SQL),
    "capital_avg_exact": (capitals.capital_avg_exact, capitals.CAPITAL_AVG_EXACT_SQL),
    "country_avg_with_capital": (capitals.country_avg_with_capital, capitals.COUNTRY_AVG_WITH_CAPITAL_SQL),
    "capital_avg_by_name": (capitals.capital_avg_by_name, capitals.CAPITAL_AVG_BY_NAME_SQL),
    "capital_yearly_means": (capitals.capital_yearly_means, capitals.CAPITAL_YEARLY_MEANS_SQL),
    "capital_avg_broadcast": (capitals.capital_avg_broadcast, capitals.CAPITAL_AVG_BROADCAST_SQL),
    "capital_report": (capitals.capital_report, capitals.CAPITAL_REPORT_SQL),
    "capitals_without_readings": (capitals.capitals_without_readings, capitals.CAPITALS_WITHOUT_READINGS_SQL),
    "countries_without_capital": (capitals.countries_without_capital, capitals.COUNTRIES_WITHOUT_CAPITAL_SQL),
    "namesake_capital_cities": (capitals.namesake_capital_cities, capitals.NAMESAKE_CAPITAL_CITIES_SQL),
    "capital_vs_country_mean": (capitals.capital_vs_country_mean, capitals.CAPITAL_VS_COUNTRY_MEAN_SQL),
    "capital_list_clean": (capitals.capital_list_clean, capitals.CAPITAL_LIST_CLEAN_SQL),
    "temperature_reports_batch": (batch.temperature_reports_batch, batch.TEMPERATURE_REPORTS_BATCH_SQL),
    "word_pair_count": (words.word_pair_count, words.WORD_PAIR_COUNT_SQL),
    "word_index": (words.word_index, words.WORD_INDEX_SQL),
    "load_freshness_by_region": (readings.load_freshness_by_region, readings.LOAD_FRESHNESS_BY_REGION_SQL),
    "readings_typed": (readings.readings_typed, readings.READINGS_TYPED_SQL),
    "readings_quarantine": (readings.readings_quarantine, readings.READINGS_QUARANTINE_SQL),
    "reading_rejects_by_file": (readings.reading_rejects_by_file, readings.READING_REJECTS_BY_FILE_SQL),
    "readings_latest": (readings.readings_latest, readings.READINGS_LATEST_SQL),
    "conflicting_readings": (readings.conflicting_readings, readings.CONFLICTING_READINGS_SQL),
    "late_loaded_readings": (readings.late_loaded_readings, readings.LATE_LOADED_READINGS_SQL),
    "city_day_corrections": (readings.city_day_corrections, readings.CITY_DAY_CORRECTIONS_SQL),
    "avg_by_country": (analytics.avg_by_country, analytics.AVG_BY_COUNTRY_SQL),
    "avg_by_region_year": (analytics.avg_by_region_year, analytics.AVG_BY_REGION_YEAR_SQL),
    "avg_by_city_year": (analytics.avg_by_city_year, analytics.AVG_BY_CITY_YEAR_SQL),
    "avg_by_city_month": (analytics.avg_by_city_month, analytics.AVG_BY_CITY_MONTH_SQL),
    "city_reading_coverage": (analytics.city_reading_coverage, analytics.CITY_READING_COVERAGE_SQL),
    "all_missing_cities": (analytics.all_missing_cities, analytics.ALL_MISSING_CITIES_SQL),
    "city_monthly_climatology": (analytics.city_monthly_climatology, analytics.CITY_MONTHLY_CLIMATOLOGY_SQL),
    "region_country_rollup": (analytics.region_country_rollup, analytics.REGION_COUNTRY_ROLLUP_SQL),
    "hottest_cities_per_region": (analytics.hottest_cities_per_region, analytics.HOTTEST_CITIES_PER_REGION_SQL),
    "city_extremes": (analytics.city_extremes, analytics.CITY_EXTREMES_SQL),
    "city_yearly_anomaly": (analytics.city_yearly_anomaly, analytics.CITY_YEARLY_ANOMALY_SQL),
    "city_warming_trend": (analytics.city_warming_trend, analytics.CITY_WARMING_TREND_SQL),
    "temperature_quantiles_by_region": (
        analytics.temperature_quantiles_by_region, analytics.TEMPERATURE_QUANTILES_BY_REGION_SQL),
    "reading_gaps_by_city": (analytics.reading_gaps_by_city, analytics.READING_GAPS_BY_CITY_SQL),
    "daily_series_filled": (series.daily_series_filled, series.DAILY_SERIES_FILLED_SQL),
    "heat_waves_by_city": (series.heat_waves_by_city, series.HEAT_WAVES_BY_CITY_SQL),
    "suspect_readings": (series.suspect_readings, series.SUSPECT_READINGS_SQL),
    "yearly_mean_revisions": (history.yearly_mean_revisions, history.YEARLY_MEAN_REVISIONS_SQL),
    "readings_history": (history.readings_history, history.READINGS_HISTORY_SQL),
    "city_name_repairs": (cities.city_name_repairs, cities.CITY_NAME_REPAIRS_SQL),
    "distinctive_words_per_file": (vocabulary.distinctive_words_per_file, vocabulary.DISTINCTIVE_WORDS_PER_FILE_SQL),
    "ranked_line_search": (vocabulary.ranked_line_search, vocabulary.RANKED_LINE_SEARCH_SQL),
    "scan_text": (steps.scan_text, steps.SCAN_TEXT_SQL),
    "scan_readings": (steps.scan_readings, steps.SCAN_READINGS_SQL),
    "scan_capitals": (steps.scan_capitals, steps.SCAN_CAPITALS_SQL),
    "write_tsv": (steps.write_tsv_round_trip, steps.WRITE_TSV_ROUND_TRIP_SQL),
    "scan_counts": (steps.scan_counts, steps.SCAN_COUNTS_SQL),
    "project_fields": (steps.project_fields, steps.PROJECT_FIELDS_SQL),
    "drop_header": (steps.drop_header, steps.DROP_HEADER_SQL),
    "filter_equals": (steps.filter_equals, steps.FILTER_EQUALS_SQL),
    "drop_sentinel": (steps.drop_sentinel, steps.DROP_SENTINEL_SQL),
    "drop_empty_words": (steps.drop_empty_words, steps.DROP_EMPTY_WORDS_SQL),
    "filter_terms": (steps.filter_terms, steps.FILTER_TERMS_SQL),
    "drop_unparsable": (steps.drop_unparsable, steps.DROP_UNPARSABLE_SQL),
    "semi_join_composite": (steps.semi_join_composite, steps.SEMI_JOIN_COMPOSITE_SQL),
    "join_after_aggregate": (capitals.country_avg_with_capital, capitals.COUNTRY_AVG_WITH_CAPITAL_SQL),
    "inner_join_city": (steps.inner_join_city, steps.INNER_JOIN_CITY_SQL),
    "broadcast_semi_join": (steps.broadcast_semi_join, steps.BROADCAST_SEMI_JOIN_SQL),
    "count_by_key": (steps.count_by_key, words.WORD_COUNT_SQL),
    "mean_by_key": (temperature.avg_by_region, temperature.AVG_BY_REGION_SQL),
    "conditional_mean": (steps.conditional_mean, steps.CONDITIONAL_MEAN_SQL),
    "mean_by_keys": (steps.mean_by_keys, steps.MEAN_BY_KEYS_SQL),
    "having_valid_readings": (steps.having_valid_readings, steps.HAVING_VALID_READINGS_SQL),
    "top_k": (steps.top_k, words.TOP_WORDS_SQL),
    "sort_key_desc": (steps.sort_key_desc, steps.SORT_KEY_DESC_SQL),
    "sort_key_asc": (steps.sort_key_asc, words.WORD_COUNT_SQL),
    "preview": (steps.preview, steps.PREVIEW_SQL),
    "tokenize": (steps.tokenize, steps.TOKENIZE_SQL),
    "normalize_word": (steps.normalize_word, steps.NORMALIZE_WORD_SQL),
    "strip_quotes": (steps.strip_quotes_lookup, steps.STRIP_QUOTES_LOOKUP_SQL),
    "scrub_key": (steps.scrub_key_lookup, steps.SCRUB_KEY_LOOKUP_SQL),
    "parse_number": (steps.parse_number_values, steps.PARSE_NUMBER_VALUES_SQL),
    "format_key_value": (steps.format_key_value, steps.FORMAT_KEY_VALUE_SQL),
    "filter_min_year": (steps.filter_min_year, steps.FILTER_MIN_YEAR_SQL),
    "format_sentence": (steps.format_sentence, steps.FORMAT_SENTENCE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, duck_views(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, scale, name):
    data_dir, con = scale
    job, sql = CASES[name]
    df = job(spark, data_dir)
    columns = df.columns
    expected = rows_of_duck(con, sql, columns)
    actual = rows_of_spark(df, columns)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("policy", ["", "_keep_sentinel", "_zero_fill"])
def test_city_means_of_the_largest_country_keep_every_spelling(spark, sf001, policy):
    df = getattr(temperature, f"avg_by_city{policy}")(spark, sf001, country="Ostreva")
    sql = getattr(temperature, f"AVG_BY_CITY{policy.upper()}_SQL").replace("'Spain'", "'Ostreva'")
    rows = rows_of_spark(df, df.columns)
    assert len({r[df.columns.index("city")] for r in rows}) == len(rows) > 0
    assert_same_rows(rows, rows_of_duck(duck_views(sf001), sql, df.columns))
