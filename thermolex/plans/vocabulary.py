"""Comparing vocabularies and searching the corpus by words.

Words are those of :func:`thermolex.plans.words.word_count`. Scores that should be equal can
differ in their last digits, so rankings compare them rounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermolex.operators.rank import top_n, top_n_per_group
from thermolex.operators.tokenize import word_array
from thermolex.plans.saved_counts import merge_counts, read_saved_runs
from thermolex.plans.words import DEFAULT_TERMS, WORDS_SQL, corpus, count_words, word_count_by_file
from thermolex.session import fresh_dir

DIGITS = 9


def distinctive_words_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``file_name, rank, word, cnt, files, score``: the ``n`` words that set each file
    apart, by how often it holds them and how few files do (``cnt * ln(all / files)``).
    Words found in every file never appear.

    Words are counted per file once. Each task keeps its best ``n`` rows of a file before
    they are gathered, so a large file's vocabulary never meets in one place.
    """
    per_file = word_count_by_file(spark, data_dir).checkpoint()
    all_files = per_file.select("file_name").distinct().count()
    files = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < all_files)
    scored = per_file.join(files, "word").withColumn("score", F.col("cnt") * F.log(F.lit(float(all_files)) / F.col("files")))
    best = top_n_per_group(scored, ["file_name"], n, F.round("score", DIGITS).desc(), F.col("word").asc())
    return best.select("file_name", F.col("rank").cast("int"), "word", "cnt", "files", "score")


def word_share_shift(spark: SparkSession, data_dir: str, saved_dir: str) -> DataFrame:
    """``word, cnt_before, cnt_now, share_before, share_now, ratio``: each word's share of
    the corpus beside its share of the word counts saved by earlier runs, read from their
    tab-separated files in ``saved_dir``. A word absent on one side has the count 0 there;
    the ratio is null if the word is new."""
    now = count_words(corpus(spark, data_dir)).withColumnRenamed("cnt", "cnt_now")
    before = merge_counts(read_saved_runs(spark, saved_dir)).select("word", F.col("cnt").alias("cnt_before"))
    both = before.join(now, "word", "full").fillna(0, ["cnt_before", "cnt_now"]).checkpoint()
    sums = both.agg(F.sum("cnt_before").alias("before"), F.sum("cnt_now").alias("now")).first()

    def share(column: str, total: int | None) -> Column:
        return F.col(column) / F.lit(float(total)) if total else F.lit(None).cast("double")

    shares = both.withColumns({"share_before": share("cnt_before", sums.before), "share_now": share("cnt_now", sums.now)})
    ratio = F.when(F.col("share_before") > 0, F.col("share_now") / F.col("share_before"))
    return shares.select("word", "cnt_before", "cnt_now", "share_before", "share_now", ratio.alias("ratio"))


def ranked_line_search(
    spark: SparkSession, data_dir: str, query: str = " ".join(DEFAULT_TERMS), n: int = 10
) -> DataFrame:
    """``rank, line_id, file_name, line_no, line, score``: the ``n`` lines that match the
    query best. A query word counts more the fewer lines hold it, and less in long lines
    (Okapi BM25 with k1 = 1.2 and b = 0.75).

    The corpus is read once: while matching lines are set aside with how often they hold
    each query word, Spark takes the number of lines, their mean length and the lines per
    query word. Only the lines set aside are scored.
    """
    terms = spark.createDataFrame([(query,)], "line string").select(F.array_distinct(word_array(F.col("line")))).first()[0]
    lines = corpus(spark, data_dir).withColumn("words", word_array(F.col("line"))).where(F.size("words") > 0)
    times = {f"times_{i}": F.size("words") - F.size(F.array_remove("words", term)) for i, term in enumerate(terms)}
    counted = lines.withColumns({"n_words": F.size("words"), **times}).drop("words")
    facts = Observation()
    holding = [F.count_if(F.col(c) > 0).alias(c) for c in times]
    counted = counted.observe(facts, F.count(F.lit(1)).alias("lines"), F.avg("n_words").alias("mean"), *holding)
    path = fresh_dir(spark, "matching_lines")
    counted.where(reduce(Column.__or__, [F.col(c) > 0 for c in times], F.lit(False))).write.parquet(path)
    matches, score = spark.read.schema(counted.schema).parquet(path), F.lit(0.0)
    for c in times:
        held, found = facts.get[c], F.col(c)
        rarity = F.log(F.lit(1 + (facts.get["lines"] - held + 0.5) / (held + 0.5)))
        score = score + rarity * 2.2 * found / (found + 0.3 + 0.9 * F.col("n_words") / F.lit(facts.get["mean"]))
    matches = matches.withColumn("score", score)
    best = top_n(matches, n, F.round("score", DIGITS).desc(), F.col("line_id").asc())
    # At most n rows are left to number.
    numbered = top_n_per_group(best.withColumn("all", F.lit(1)), ["all"], n, F.round("score", DIGITS).desc(), F.col("line_id").asc())
    return numbered.select(F.col("rank").cast("int"), "line_id", "file_name", "line_no", "line", "score")


def possible_misspellings(spark: SparkSession, data_dir: str, factor: int = 10, min_letters: int = 4) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt``: words one slip away from a word that occurs
    at least ``factor`` times as often; the most frequent such word is suggested.

    A slip adds, drops or replaces a letter or swaps two neighbours. Two words one slip apart
    give the same string when each loses at most one letter, so only words that share such a
    string are compared. No more than a few hundred words can share one.
    """
    words = count_words(corpus(spark, data_dir)).where(F.col("word").rlike(f"^[a-z]{{{min_letters},}}$")).checkpoint()
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: _without("word", i))
    keyed = words.select("word", "cnt", F.explode(F.array_distinct(F.array_append(shorter, F.col("word")))).alias("key"))
    other = keyed.select("key", F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"))
    frequent = keyed.join(other, "key").where(F.col("suggestion_cnt") >= factor * F.col("cnt")).drop("key").distinct()
    near = frequent.where((F.col("word") != F.col("suggestion")) & _one_slip_apart("word", "suggestion"))
    best = F.max_by(F.struct("suggestion", "suggestion_cnt"), F.struct("suggestion_cnt", _descending("suggestion")))
    return near.groupBy("word", "cnt").agg(best.alias("best")).select("word", "cnt", "best.*")


def _without(word: str, i: Column) -> Column:
    """The word without its i-th letter."""
    return F.concat(F.substring(F.col(word), F.lit(1), i - 1), F.substring(F.col(word), i + 1, F.length(word)))


def _one_slip_apart(a: str, b: str) -> Column:
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(
            F.substring(F.col(a), F.lit(1), i - 1),
            F.substring(F.col(a), i + 1, F.lit(1)),
            F.substring(F.col(a), i, F.lit(1)),
            F.substring(F.col(a), i + 2, F.length(a)),
        )
        == F.col(b),
    )
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & swapped)


def _descending(word: str) -> Column:
    """Sorts words of the letters a to z in reverse: a mirrored alphabet, and an end mark
    above all letters, so that a word comes after the longer ones it begins."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.concat(F.translate(F.col(word), letters, letters[::-1]), F.lit("~"))


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

DISTINCTIVE_WORDS_PER_FILE_SQL = f"""WITH {WORDS_SQL},
per_file AS (SELECT file_name, word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY file_name, word),
scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT file_name) FROM per_file) / files) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM per_file)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS rank
    FROM scored WHERE score > 0
)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, cnt, files, score FROM ranked WHERE rank <= 10"""

WORD_SHARE_SHIFT_SQL = f"""WITH {WORDS_SQL},
now AS (SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word),
before AS (
    SELECT word, sum(cnt) AS cnt FROM (SELECT DISTINCT word, cnt, run_name FROM saved_word_counts WHERE cnt IS NOT NULL)
    GROUP BY word
),
both_sides AS (
    SELECT coalesce(b.word, n.word) AS word, CAST(coalesce(b.cnt, 0) AS BIGINT) AS cnt_before, coalesce(n.cnt, 0) AS cnt_now
    FROM before b FULL JOIN now n ON b.word = n.word
),
shares AS (
    SELECT *, cnt_before / nullif(sum(cnt_before) OVER (), 0) AS share_before, cnt_now / nullif(sum(cnt_now) OVER (), 0) AS share_now
    FROM both_sides
)
SELECT *, share_now / nullif(share_before, 0) AS ratio FROM shares"""

RANKED_LINE_SEARCH_SQL = r"""WITH lines AS (
    SELECT *, list_filter(list_transform(string_split(line, ' '), lambda p: lower(regexp_replace(p, '[^a-zA-Z0-9]', '', 'g'))), lambda w: w <> '') AS words
    FROM corpus_lines
),
facts AS (SELECT count(*) AS n, avg(len(words)) AS a FROM lines WHERE len(words) > 0),
terms AS (SELECT unnest(['america', 'president', 'washington']) AS term),
held AS (SELECT term, (SELECT count(*) FROM lines WHERE list_contains(words, term)) AS d FROM terms),
hits AS (
    SELECT line_id, file_name, line_no, line, len(words) AS w, d, len(list_filter(words, lambda x: x = term)) AS f
    FROM lines, held WHERE list_contains(words, term)
),
scored AS (
    SELECT line_id, file_name, line_no, line, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * w / a)) AS score
    FROM hits, facts GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, line_id) AS INTEGER) AS rank, * FROM scored
ORDER BY rank LIMIT 10"""
