"""Judging web addresses: explicit rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, so it
carries what the rules say about some addresses over to similar ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled addresses that the model learns from, at most.
TRAINING_ROWS = 20_000
FEATURES = 1 << 16
GRAMS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters
    lower-cased; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct of ``name`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between end marks, tagged with where they come from."""
    text = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
        gram = lambda i: F.concat(F.lit(f"{mark}{n}:"), F.substring(text, i, F.lit(n)))
        return F.coalesce(F.transform(starts, gram), F.array().cast("array<string>"))

    return F.concat(*map(of_size, GRAMS))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds ``features``, hashed n-gram counts of ``host`` and ``path``."""
    tokens = urls.withColumn("_grams", F.concat(grams(F.col("host"), "h"), grams(F.col("path"), "p")))
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="features").transform(tokens).drop("_grams")


def fit(labelled: DataFrame):
    """Logistic regression on a table of ``host, path, label`` (1 for allow, 0 for
    block), which is small by contract: at most ``TRAINING_ROWS`` rows are used, those
    whose address has the smallest hash. Returns the model, or, where the labels are all
    alike or missing, their only verdict (``allow`` without any)."""
    rows = labelled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_ROWS)
    rows = with_features(rows.select("host", "path", F.col("label").cast("double").alias("label"))).checkpoint()
    seen = [r[0] for r in rows.select("label").distinct().collect()]
    if len(seen) < 2:
        return "block" if seen == [0.0] else "allow"
    return LogisticRegression(maxIter=40, regParam=1e-3).fit(rows.select("features", "label"))


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``p_allow`` of every page.

    The longest fitting rule decides; ``rule`` is null where none fits and the model
    decides: allow at a probability of one half or more. It learns from ``labelled``
    (``host, path, label``) or, without it, from the pages that rules decide. Null and
    malformed addresses have empty host and path and are judged like any other.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("_rule", fitting_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        decided = parts.where(F.col("_rule").isNotNull())
        labelled = decided.select("host", "path", (F.col("_rule.verdict") == "allow").cast("int").alias("label"))
    model = fit(labelled)
    if isinstance(model, str):
        scored = parts.withColumn("p_allow", F.lit(float(model == "allow")))
    else:
        scored = model.transform(with_features(parts)).withColumn("p_allow", vector_to_array("probability")[1])
    learned = F.when(F.col("p_allow") >= 0.5, "allow").otherwise("block")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"),
        "p_allow",
    )
