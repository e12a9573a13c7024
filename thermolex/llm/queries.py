"""The corpus jobs over the tables of a data folder, each called as ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.llm import bpe, chat, clusters, jaccard, language_model, lines, neighbours, packing, quality, repeats, resampling, toxicity, urls
from thermolex.session import fresh_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again; returns digests of both, to compare
    tokenised corpora without moving them."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokens = bpe.decode(bpe.encode(docs, path), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs every document into training sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


PAGE_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its address."""
    return urls.judge(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back; returns digests of the turns and of
    the text that training learns from."""
    records = chat.column_turns(chat.gather_turns(conversations), keep=["conv_id"])
    formatted = chat.format_turns(records)
    read = formatted.select(
        "conv_id",
        chat.formatted_text(F.col("segments")).alias("formatted"),
        chat.unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("learned"),
    ).withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model may see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures every document and says whether it reads like prose."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality.assess(docs, quality.language_references(docs))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes from every document what an earlier one already says in 50 bytes or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = repeats.remove_repeats(docs, fresh_dir(spark, "repeats"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes from every document the lines that an earlier one holds, or nearly so."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return lines.remove_lines(docs, fresh_dir(spark, "lines")).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard.near_duplicates(docs, fresh_dir(spark, "shingles"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents, preferring those whose words are those of the
    benchmark texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resampling.resample(docs, target, fresh_dir(spark, "resampled"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and the whole split are
    and a digest of its centroid, to compare runs."""
    found = clusters.cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"), fresh_dir(spark, "clusters"))
    inertia = found.members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    # A row per centroid: small, whatever the number of vectors.
    summary = found.centroids.join(inertia, "cluster").select(
        "cluster",
        F.col("inertia").try_cast("long").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).try_cast("long").alias("inertia"),
        F.sha2(components, 256).alias("centroid_sha256"),
    )
    return found.members.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them; the last seventh
    shows how well the model does on unseen text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score(docs, ~unseen, fresh_dir(spark, "likelihoods"))
    return scored.select("doc_id", F.coalesce(unseen, F.lit(False)).alias("held_out"), *scored.columns[1:])
