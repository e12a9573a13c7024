"""Word-frequency jobs over the delivered text corpus (``corpus_lines``).

A word is defined in :mod:`thermolex.functions.words`. All jobs tokenise with one
regular-expression pass per line, explode, and count with a partial aggregation in
every task, so the most frequent word (several percent of all words) is reduced
map-side and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolex.functions.words import split_pieces
from thermolex.operators.aggregate import count_by
from thermolex.operators.partitioning import spread, tasks_for
from thermolex.operators.rank import top_n, top_n_per_group
from thermolex.operators.tokenize import line_words, piece_words, word_array
from thermolex.session import fresh_dir
from thermolex.sources.delimited import read_counts_tsv, write_tsv
from thermolex.sources.tables import read_corpus_lines
from thermolex.sources.text import read_text_lines

# Search terms used by default.
DEFAULT_TERMS = ("america", "president", "washington")


# --- DataFrame-level operations -------------------------------------------------------


def count_words(lines: DataFrame, text_col: str = "line", lower_first: bool = False) -> DataFrame:
    """``word, cnt`` for every distinct word of the lines."""
    return count_by(line_words(lines, text_col, lower_first=lower_first), "word")


def search_terms(
    lines: DataFrame, terms: Sequence[str], text_col: str = "line", lower_first: bool = False
) -> DataFrame:
    """``word, cnt`` for the terms that occur; the filter runs before the shuffle, so
    only matching words are exchanged."""
    wanted = sorted(set(terms))
    words = line_words(lines, text_col, lower_first=lower_first).where(F.col("word").isin(wanted))
    return count_by(words, "word")


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows by ``cnt`` descending, ties by word in byte order."""
    return top_n(counts, n, F.col("cnt").desc(), F.col("word").asc())


# --- Jobs over the corpus table ---------------------------------------------------------


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus lines, spread over the cluster's cores when the scan gives fewer
    tasks, since tokenising is the CPU-heavy step of every word job."""
    return spread(read_corpus_lines(spark, data_dir), "line_id")


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts every word and writes ``word<TAB>count`` lines in byte order of word.

    The output folder must not exist yet: a finished count is never overwritten.
    Returns the counts as read back from the written files.
    """
    path = out_dir or fresh_dir(spark, "word_count")
    counts = count_words(corpus(spark, data_dir))
    write_tsv(counts.orderBy("word"), path)
    return read_counts_tsv(spark, path)


def word_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS, out_dir: str | None = None
) -> DataFrame:
    """Counts the occurrences of whole-word search terms and writes them sorted by word.

    A term without hits has no row; a term listed twice gives one row.
    """
    path = out_dir or fresh_dir(spark, "word_search")
    hits = search_terms(corpus(spark, data_dir), terms)
    write_tsv(hits.orderBy("word"), path)
    return read_counts_tsv(spark, path)


def top_words(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``n`` most frequent words, in two stages.

    Stage one counts every word and saves the counts as tab-separated files; stage two
    reads the saved counts back and keeps the top ``n`` (each task keeps its own best
    ``n`` before the final merge), then writes them largest first.
    """
    base = out_dir or fresh_dir(spark, "top_words")
    counts_path, top_path = f"{base}/counts", f"{base}/top"
    write_tsv(count_words(corpus(spark, data_dir)), counts_path)
    best = most_frequent(read_counts_tsv(spark, counts_path), n)
    write_tsv(best.coalesce(1), top_path)
    return read_counts_tsv(spark, top_path)


def word_count_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Counts every word of delivered text files (a file, folder or glob) read as lines,
    and writes ``word<TAB>count`` lines in byte order of word to a new folder."""
    counts = count_words(spread(read_text_lines(spark, path), "file_name", "line"))
    write_tsv(counts.orderBy("word"), out_dir)
    return read_counts_tsv(spark, out_dir)


def word_count_lower_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts every word, lower-casing each piece before stripping it."""
    return count_words(corpus(spark, data_dir), lower_first=True)


def word_search_lower_first(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Counts search terms with words lower-cased before stripping."""
    return search_terms(corpus(spark, data_dir), terms, lower_first=True)


def top_words_lower_first(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, lower-casing before stripping."""
    return most_frequent(count_words(corpus(spark, data_dir), lower_first=True), n)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, word, cnt``: occurrences of each word in each delivered file."""
    words = line_words(corpus(spark, data_dir), keep=("file_name",))
    return count_by(words, "file_name", "word")


def word_count_by_arrival_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``arrival_month, word, cnt``: occurrences of each word in the text that arrived
    in each calendar month, to follow the vocabulary over time."""
    lines = corpus(spark, data_dir).withColumn("arrival_month", F.trunc(F.to_date("arrived_at"), "month"))
    return count_by(line_words(lines, keep=("arrival_month",)), "arrival_month", "word")


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, files, cnt``: how many delivered files contain each word, and its total.

    Counted per (word, file) first, with a partial step in every task, then rolled up
    per word; no distinct set of file names is ever held per word.
    """
    per_file = word_count_by_file(spark, data_dir)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def word_search_by_file(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """``file_name, word, cnt`` for the search terms found in each file."""
    wanted = sorted(set(terms))
    words = line_words(corpus(spark, data_dir), keep=("file_name",)).where(F.col("word").isin(wanted))
    return count_by(words, "file_name", "word")


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """``file_name, rank, word, cnt``: the ``n`` most frequent words of each file, ties
    by word in byte order. Ranking runs on the per-file counts, so a file's window
    holds its vocabulary rather than its raw words."""
    per_file = word_count_by_file(spark, data_dir)
    ranked = top_n_per_group(per_file, ["file_name"], n, F.col("cnt").desc(), F.col("word").asc())
    return ranked.select("file_name", F.col("rank").cast("int"), "word", "cnt")


def word_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, forms, cnt``: how many distinct written pieces give each word.

    Pieces are counted per (word, written form) first, then rolled up per word, so a
    common word's many forms are never gathered in one place.
    """
    pieces = piece_words(corpus(spark, data_dir)).where(F.col("word") != "")
    per_form = count_by(pieces, "word", "piece")
    return per_form.groupBy("word").agg(F.count(F.lit(1)).alias("forms"), F.sum("cnt").cast("bigint").alias("cnt"))


def corpus_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, empty_lines, pieces, words, dropped, distinct_words.

    One pass over the corpus: every line's own figures (pieces, words) travel with
    its first word (or with a null word for a line without words) through the single
    word-count shuffle, where they are summed per word with a partial step in every
    task; the final fold adds them up and counts the distinct words.
    """
    per_line = corpus(spark, data_dir).select(
        F.size(split_pieces(F.col("line"))).alias("pieces"), word_array(F.col("line")).alias("words")
    )
    exploded = per_line.select(
        "pieces", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_word = exploded.groupBy("word").agg(
        F.count_if(first).alias("lines"),
        F.count_if(first & (F.col("n_words") == 0)).alias("empty_lines"),
        F.sum(F.when(first, F.col("pieces"))).alias("pieces"),
        F.sum(F.when(first, F.col("n_words"))).alias("words"),
    )
    totals = per_word.agg(
        F.sum("lines").alias("lines"),
        F.sum("empty_lines").alias("empty_lines"),
        F.sum("pieces").alias("pieces"),
        F.sum("words").alias("words"),
        F.count("word").alias("distinct_words"),
    )
    zero = F.lit(0)
    return totals.select(
        F.coalesce("lines", zero).cast("bigint").alias("lines"),
        F.coalesce("empty_lines", zero).cast("bigint").alias("empty_lines"),
        F.coalesce("pieces", zero).cast("bigint").alias("pieces"),
        F.coalesce("words", zero).cast("bigint").alias("words"),
        (F.coalesce("pieces", zero) - F.coalesce("words", zero)).cast("bigint").alias("dropped"),
        F.coalesce("distinct_words", zero).cast("bigint").alias("distinct_words"),
    )


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word follows each other word within a line. Pieces that hold no
    word do not separate neighbours."""
    words = corpus(spark, data_dir).select(word_array(F.col("line")).alias("words"))
    pairs = F.arrays_zip(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))).alias("first"),
        F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))).alias("second"),
    )
    return count_by(words.select(F.inline(pairs).alias("first", "second")), "first", "second")


# A line holds a dozen words or so, each of which becomes a row of the index.
LINES_PER_TASK = 200_000


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """A full-text index: for every word and line, where in the line the word stands.

    The index is stored by a hash of the word (``bucket``) and sorted by word within each
    file, so looking up one word reads one folder and skips most of it."""
    path = out_dir or fresh_dir(spark, "word_index")
    bucketed = word_places(spark, data_dir).withColumn("bucket", word_bucket(F.col("word"), buckets)).hint("rebalance", "bucket")
    bucketed.sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path).select("word", "line_id", "file_name", "line_no", "positions")


def word_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, line_id, file_name, line_no, positions`` of every word and line."""
    lines = read_corpus_lines(spark, data_dir)
    # With whole lines dealt out by their id, their words are grouped without another shuffle.
    lines = lines.repartition(tasks_for(lines, LINES_PER_TASK), "line_id")
    words = lines.select("line_id", "file_name", "line_no", F.posexplode(word_array(F.col("line"))).alias("place", "word"))
    return words.groupBy("word", "line_id", "file_name", "line_no").agg(
        F.sort_array(F.collect_list(F.col("place") + 1)).alias("positions")
    )


def word_bucket(word: Column, buckets: int = 64) -> Column:
    """The index folder that holds a word."""
    return F.pmod(F.hash(word), F.lit(buckets))


INDEX_SCHEMA = "word string, line_id bigint, file_name string, line_no bigint, positions array<int>, bucket int"


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative standard deviation
    ``rsd``). Each task builds a fixed-size sketch that merges in any order, so the
    estimate uses constant memory and does not depend on row order."""
    words = line_words(corpus(spark, data_dir))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Heavy hitters: every word whose count is at least ``share`` of all words, and
    maybe some down to nine tenths of that, so that rounding never hides one.

    The corpus is tokenised and counted once (partial aggregation in every task); the
    counts, one row per distinct word and far smaller than the corpus, are pinned with
    a checkpoint so that the total and the threshold filter both read them instead of
    tokenising again. The reported counts are exact, well inside any error bound.
    """
    counts = count_words(corpus(spark, data_dir)).checkpoint()
    total = counts.agg(F.sum("cnt").alias("n")).first()["n"] or 0
    return counts.where(F.col("cnt") >= F.lit(0.9 * share * total)).select("word", "cnt")


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------
# Each statement states what the job of the same name returns, row by row, with the
# default parameters, and is used by the tests to check the Spark jobs.

WORDS_SQL = """
pieces AS (SELECT file_name, unnest(string_split(line, ' ')) AS piece FROM corpus_lines),
words AS (
    SELECT file_name, piece, lower(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS word
    FROM pieces
)"""

_WORDS_LOWER_FIRST_SQL = """
pieces AS (SELECT file_name, unnest(string_split(line, ' ')) AS piece FROM corpus_lines),
words AS (
    SELECT file_name, piece, regexp_replace(lower(piece), '[^a-z0-9]', '', 'g') AS word
    FROM pieces
)"""

_TERMS_SQL = "('america', 'president', 'washington')"

WORD_COUNT_SQL = f"""WITH {WORDS_SQL}
SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word"""

WORD_SEARCH_SQL = f"""WITH {WORDS_SQL}
SELECT word, count(*) AS cnt FROM words WHERE word IN {_TERMS_SQL} GROUP BY word"""

TOP_WORDS_SQL = f"""WITH {WORDS_SQL}
SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word
ORDER BY cnt DESC, word LIMIT 10"""

WORD_COUNT_LOWER_FIRST_SQL = f"""WITH {_WORDS_LOWER_FIRST_SQL}
SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word"""

WORD_SEARCH_LOWER_FIRST_SQL = f"""WITH {_WORDS_LOWER_FIRST_SQL}
SELECT word, count(*) AS cnt FROM words WHERE word IN {_TERMS_SQL} GROUP BY word"""

TOP_WORDS_LOWER_FIRST_SQL = f"""WITH {_WORDS_LOWER_FIRST_SQL}
SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word
ORDER BY cnt DESC, word LIMIT 10"""

WORD_COUNT_BY_FILE_SQL = f"""WITH {WORDS_SQL}
SELECT file_name, word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY file_name, word"""

WORD_COUNT_BY_ARRIVAL_MONTH_SQL = """WITH
pieces AS (
    SELECT date_trunc('month', CAST(arrived_at AS DATE)) AS arrival_month, unnest(string_split(line, ' ')) AS piece
    FROM corpus_lines
),
words AS (SELECT arrival_month, lower(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS word FROM pieces)
SELECT CAST(arrival_month AS DATE) AS arrival_month, word, count(*) AS cnt FROM words WHERE word <> ''
GROUP BY arrival_month, word"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {WORDS_SQL}
SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word"""

WORD_SEARCH_BY_FILE_SQL = f"""WITH {WORDS_SQL}
SELECT file_name, word, count(*) AS cnt FROM words WHERE word IN {_TERMS_SQL} GROUP BY file_name, word"""

TOP_WORDS_PER_FILE_SQL = f"""WITH {WORDS_SQL},
per_file AS (SELECT file_name, word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY file_name, word),
ranked AS (
    SELECT file_name, word, cnt,
           row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word) AS rank
    FROM per_file
)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, cnt FROM ranked WHERE rank <= 3"""

WORD_VARIANT_COUNTS_SQL = f"""WITH {WORDS_SQL}
SELECT word, count(DISTINCT piece) AS forms, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word"""

CORPUS_TOKEN_STATS_SQL = f"""WITH {WORDS_SQL},
per_line AS (
    SELECT len(string_split(line, ' ')) AS pieces,
           len(list_filter(
               list_transform(string_split(line, ' '),
                              lambda p: lower(regexp_replace(p, '[^a-zA-Z0-9]', '', 'g'))),
               lambda w: w <> '')) AS words
    FROM corpus_lines
)
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE words = 0) AS BIGINT) AS empty_lines,
       CAST(coalesce(sum(pieces), 0) AS BIGINT) AS pieces,
       CAST(coalesce(sum(words), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(pieces), 0) - coalesce(sum(words), 0) AS BIGINT) AS dropped,
       (SELECT CAST(count(DISTINCT word) AS BIGINT) FROM words WHERE word <> '') AS distinct_words
FROM per_line"""

_LINE_WORDS_SQL = """
line_words AS (
    SELECT line_id, file_name, line_no,
           list_filter(list_transform(string_split(line, ' '),
                                      lambda x: lower(regexp_replace(x, '[^a-zA-Z0-9]', '', 'g'))), lambda x: x <> '') AS words
    FROM corpus_lines
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM line_words)"""

WORD_PAIR_COUNT_SQL = f"""WITH {_LINE_WORDS_SQL}
SELECT words[place] AS first, words[place + 1] AS second, count(*) AS cnt
FROM places WHERE place < len(words) GROUP BY ALL"""

WORD_INDEX_SQL = f"""WITH {_LINE_WORDS_SQL}
SELECT words[place] AS word, line_id, file_name, line_no, list(CAST(place AS INTEGER) ORDER BY place) AS positions
FROM places GROUP BY ALL"""
