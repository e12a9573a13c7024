"""Removing lines that an earlier document already holds, word for word or nearly.

Lines are compared without case and spacing. Two lines are alike when an edit distance over
words is at most a fifth of the longer one. Such lines still share many runs of three
words, so each line is looked up by those ``TRIPLES`` of its runs that come first in one
order for all lines. Lines that meet there and may be alike by the words they hold are
confirmed by the edit distance. Of each connected group of lines one occurrence stays, the
first. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolex.llm.components import connected, saved

# Of so many words of the longer line, one may be changed. Whole numbers keep the limit exact.
WORDS_PER_EDIT = 5
# Shorter lines go only if they are equal and have so many characters besides blanks. What
# is shorter still, such as a heading or a date, recurs by nature and always stays.
MIN_WORDS = 5
MIN_CHARS = 20
# Characters that stand for words: those of three bytes before the surrogates.
FIRST_CODE, CODES = 0x800, 0xD000
# Lines of up to 12 words are looked up by all their runs, which finds every pair. Of
# longer pairs with a fifth of their words replaced at random, over 99 % share one of these.
TRIPLES = 10
# Runs of words that are all this short are common and come last.
SHORT_WORD = 4
# Lines of a bucket, next in order of length, that each line is compared with first.
NEIGHBOURS = 3
# So many of the most common words are put in order of how many lines hold them. Their
# places lie in Unicode's private area, which ends here.
RANKED, LAST_CODE = 6000, 0xF8FF
# Parts in which crowded buckets are compared.
PARTS = 4
LINE = ("key", "n", "low", "high")


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no`` (from 0), ``line`` (lower-case, with blanks for tabs) and its
    ``key``, a hash without its blanks."""
    text = F.replace(F.replace(F.lower("text"), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    lines = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", "line", F.xxhash64(F.replace("line", F.lit(" "), F.lit(""))).alias("key"))


def words_of(line: str) -> Column:
    return F.array_remove(F.split(line, " "), "")


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, key, n`` (number of words) of every line, the words it holds as
    bits of ``low`` and ``high``, its ``code`` of one character a word (in UTF-16, which takes
    two bytes for each), its ``chars`` besides blanks, and its runs of words, ``t0`` and on (null where it has fewer)."""
    top = F.lit(-(1 << 63))
    # Negative codes sort first: they stand for longer words and for runs that hold one.
    code = lambda w: F.when(F.length(w) > SHORT_WORD, F.xxhash64(w).bitwiseOR(top)).otherwise(F.xxhash64(w).bitwiseAND(F.lit((1 << 63) - 1)))
    chars = F.length(F.replace("line", F.lit(" "), F.lit(""))).alias("chars")
    lines = text_lines(docs).select("doc_id", "line_no", "key", chars, F.transform(words_of("line"), code).alias("words"))
    lines = lines.select("*", F.size("words").alias("n"))
    # One character per word, of many, is enough to count changed words.
    numbers = F.transform("words", lambda w: F.lpad(F.hex(F.pmod(w, F.lit(CODES)) + FIRST_CODE), 4, "0"))
    short = F.unhex(F.array_join(numbers, ""))

    def run(*words: Column) -> Column:
        sign = words[0]
        for w in words[1:]:
            sign = sign.bitwiseOR(w)
        return F.shiftrightunsigned(F.xxhash64(*words), 1).bitwiseOR(sign.bitwiseAND(top))

    at = lambda i: F.get("words", i)
    triples = F.transform(F.slice("words", 1, F.greatest(F.col("n") - 2, F.lit(0))), lambda w, i: run(w, at(i + 1), at(i + 2)))
    # A change of the middle word of five leaves no run of three: the words around it stand in.
    around = F.when(F.col("n") == 5, F.array(run(*[at(F.lit(i)) for i in (0, 1, 3, 4)]))).otherwise(F.array().cast("array<bigint>"))
    first = F.slice(F.sort_array(F.array_distinct(F.concat(triples, around))), 1, TRIPLES)
    first = F.when(F.col("n") >= MIN_WORDS, first)

    def held(half: int) -> Column:
        def add(bits: Column, w: Column) -> Column:
            own = F.shiftrightunsigned(w, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(half).cast("long"))
            return bits.bitwiseOR(F.call_function("shiftleft", own, w.bitwiseAND(F.lit(63)).cast("int")))

        return F.aggregate("words", F.lit(0).cast("long"), add)

    found = lines.select("doc_id", "line_no", "key", "n", "chars", held(0).alias("low"), held(1).alias("high"), first.alias("first"), short.alias("code"))
    return found.select("doc_id", "line_no", *LINE, "code", "chars", *[F.get("first", F.lit(i)).alias(f"t{i}") for i in range(TRIPLES)])


def similar(a: str, b: str) -> Column:
    """Whether two codes are alike: edit distance at most a fifth of the longer one."""
    most = F.floor(F.greatest(F.length(a), F.length(b)) / WORDS_PER_EDIT).cast("int")
    # Beyond the limit the distance reads -1, which saves most of the work.
    return F.call_function("levenshtein", F.col(a), F.col(b), most) >= 0


def buckets(lines: DataFrame) -> DataFrame:
    """Lines (one row per key, as ``sketches`` has them) in every bucket that they share with
    others: ``band`` (the run of words that its lines hold), ``size``, the line ``x``, and
    ``earlier``, the ``NEIGHBOURS`` lines before this one in order of length."""
    banded = lines.select("key", F.explode(F.array(*[f"t{i}" for i in range(TRIPLES)])).alias("band")).where("band is not null")
    own = Window.partitionBy("band")
    shared = banded.withColumn("size", F.count(F.lit(1)).over(own)).where("size > 1")
    shared = shared.join(lines.select("key", F.struct(*LINE).alias("x")), "key")
    earlier = F.array(*[F.lag("x", i).over(own.orderBy("x.n", "key")) for i in range(1, NEIGHBOURS + 1)])
    return shared.select("band", "size", "x", earlier.alias("earlier"))


def likely(pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of lines (structs ``x`` and ``y``) that may be alike: each word that
    only one of them holds takes an edit, so too many such words rule a pair out."""
    longer = F.greatest("x.n", "y.n")
    near = WORDS_PER_EDIT * (longer - F.least("x.n", "y.n")) <= longer
    for one, other in (("x", "y"), ("y", "x")):
        only = [F.bit_count(F.col(f"{one}.{c}").bitwiseAND(F.bitwise_not(f"{other}.{c}"))) for c in ("low", "high")]
        near &= WORDS_PER_EDIT * (only[0] + only[1]) <= longer
    return pairs.where(near).select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def codes_of(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """``key, code`` of the ``wanted`` keys, once each."""
    return rows.select("key", "code").join(wanted, "key", "left_semi").groupBy("key").agg(F.min("code").alias("code"))


def confirmed(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs whose words, by the codes in ``rows``, are similar."""
    codes = saved(codes_of(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), rows))
    left, right = codes.toDF("a", "code_a"), codes.toDF("b", "code_b")
    return pairs.join(left, "a").join(right, "b").where(similar("code_a", "code_b")).select("a", "b")


def apart(shared: DataFrame, groups: DataFrame, rows: DataFrame) -> DataFrame:
    """Likely pairs that the neighbours in ``shared`` buckets left out and whose lines are
    not in one group yet; ``rows`` has the lines' codes.

    Similar lines hold the same words but for a fifth of the longer one's. With the words of
    both in one order, they then share one of the first fifth and one more. The order is by
    how few lines hold a word, so lines that have only a common passage between them hardly
    ever meet. The buckets are compared in ``PARTS`` parts, one after the other, as the words
    of all of them would fill the disk.
    """
    crowded = shared.where(F.col("size") > NEIGHBOURS + 1).select("band", "x", F.col("x.key").alias("key"))
    crowded = crowded.join(groups.withColumnRenamed("id", "key"), "key", "left")
    crowded = crowded.select("band", "x", "key", F.coalesce("group", "key").alias("group"))
    several = crowded.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    left = crowded.join(several.select("band"), "band", "left_semi")
    left = saved(left.withColumn("part", F.pmod("band", F.lit(PARTS))))
    rarest = saved(rare_words(saved(codes_of(left.select("key").distinct(), rows))))
    found = [saved(likely(sharing(left.where(F.col("part") == part), rarest))) for part in range(PARTS)]
    return reduce(DataFrame.unionByName, found).distinct()


def rare_words(codes: DataFrame) -> DataFrame:
    """``key`` and ``rare``, the line's words that the fewest lines hold, as many as the
    longest line that may be like it can change, and one more."""
    letters = lambda code: F.array_distinct(F.split(code, ""))
    holders = codes.select(F.explode(letters("code")).alias("word")).groupBy("word").count()
    common = "".join(r.word for r in holders.orderBy(F.desc("count"), "word").limit(RANKED).collect())
    # Common words get characters that sort after all others, the most common one the last.
    ranked = F.translate("code", common, "".join(chr(LAST_CODE - i) for i in range(len(common))))
    # The longer line has at most a quarter more words than the other.
    most = F.floor(F.length("code") / 4).cast("int") + 1
    return codes.select("key", F.slice(F.sort_array(letters(ranked)), F.lit(1), most).alias("rare"))


def sharing(lines: DataFrame, rarest: DataFrame) -> DataFrame:
    """Pairs ``x, y`` of lines of different groups that have a bucket and a rare word in common."""
    # Both sides of the join are the same table, so Spark shuffles it once.
    words = lines.join(rarest, "key").select("band", "x", "group", F.posexplode("rare").alias("place", "word"))
    a, b = words.alias("a"), words.alias("b")
    longer = F.greatest("a.x.n", "b.x.n")
    spare = F.floor(longer / WORDS_PER_EDIT) - longer
    early = (F.col("a.place") - F.col("a.x.n") <= spare) & (F.col("b.place") - F.col("b.x.n") <= spare)
    meet = (F.col("a.band") == F.col("b.band")) & (F.col("a.word") == F.col("b.word")) & (F.col("a.group") < F.col("b.group"))
    return a.join(b, meet & early).select(F.col("a.x").alias("x"), F.col("b.x").alias("y"))


def line_groups(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """``id, group`` of lines (one row per key) with similar ones; ``rows`` has their codes.

    Each line is compared with its neighbours in every bucket, which joins the many
    variants of a line without comparing each with each. Where a larger bucket still holds
    several groups, lines of different groups that share a rare word are compared too, so
    no link is lost.
    """
    shared = saved(buckets(lines))
    close = shared.select("x", F.explode("earlier").alias("y")).where("y is not null")
    links = confirmed(saved(likely(close)), rows)
    groups = saved(connected(links))
    more = saved(confirmed(saved(apart(shared, groups, rows)), rows))
    # Groups that these links join become one; a line without a group stands for itself.
    left, right = groups.toDF("a", "x"), groups.toDF("b", "y")
    between = more.join(left, "a", "left").join(right, "b", "left")
    joined = saved(connected(between.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))))
    final = groups.join(joined.toDF("group", "whole"), "group", "left").select("id", F.coalesce("whole", "group").alias("group"))
    return final.unionByName(joined).distinct()


def repeated_lines(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``gone``, the numbers of its lines that stand elsewhere already.
    ``folder`` is a new folder on shared storage for the lines' sketches."""
    sketches(docs).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder).withColumn("code", F.decode("code", "UTF-16BE"))
    rows = stored.where((F.col("n") >= MIN_WORDS) | (F.col("chars") >= MIN_CHARS))
    sketch = [c for c in rows.columns if c not in ("doc_id", "line_no", "key", "code", "chars")]
    keys = rows.groupBy("key").agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("copies"), *[F.min(c).alias(c) for c in sketch])
    lines = keys.select("key", *sketch)
    groups = line_groups(lines, rows).withColumnRenamed("id", "key")
    repeated = keys.join(groups, "key", "left").where("copies > 1 or group is not null")
    repeated = repeated.select("key", "doc", F.coalesce("group", "key").alias("group"))
    owners = repeated.groupBy("group").agg(F.min("doc").alias("owner"))
    found = rows.select("doc_id", "line_no", "key").join(repeated.select("key", "group"), "key").join(owners, "group")
    place = F.row_number().over(Window.partitionBy("doc_id", "group").orderBy("line_no"))
    gone = found.withColumn("place", place).where("doc_id != owner or place > 1")
    return gone.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))


def remove_lines(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with all its columns, ``text`` without repeated lines, and ``n_lines`` and
    ``n_removed`` after them.

    ``doc_id`` decides which occurrence is first and must be unique; rows that repeat
    exactly are treated alike. Null and empty texts stay as they are, and so do lines under
    ``MIN_WORDS`` words that have no equal or under ``MIN_CHARS`` characters. Extra columns
    may have any names.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"))
    gone = repeated_lines(docs.select("doc_id", "text").where("doc_id is not null"), folder)
    joined = whole.join(gone, "doc_id", "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    counts = (F.coalesce(F.size(lines), F.lit(0)), F.coalesce(F.size("gone"), F.lit(0)))
    return joined.select(*columns, F.greatest(counts[0], F.lit(0)).alias("n_lines"), F.greatest(counts[1], F.lit(0)).alias("n_removed"))
