"""Queries that run the operators with standard settings on the `documents`, `pages` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.llm.chunking import remove_repeated_chunks
from claimtally.llm.classifier import train_classifier
from claimtally.llm.language_model import score_texts
from claimtally.llm.minhash import MinHash
from claimtally.llm.mixing import assign_cyclic_weights, plan_mix
from claimtally.llm.near_duplicates import cluster_near_duplicates
from claimtally.llm.packing import pack_documents, resolve_tokenizer_path
from claimtally.llm.quality_rules import evaluate_quality
from claimtally.llm.suffix_array import remove_repeated_passages
from claimtally.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules

# (host, path prefix, verdict)
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

SOURCE_WEIGHTS = (5, 2, 1)

# Dropping a good document is worse than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page, based on the rule matching its URL or an alias."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    verdicts = evaluate_url_rules(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )
    return verdicts.drop("url")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 80% of their four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir), MinHash(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each text, using a suffix array."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of chunks that occur earlier in the corpus from each text."""
    return remove_repeated_chunks(read_table(spark, data_dir).select("doc_id", "text"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence assignment and checksum of each document piece. Each piece fills its sequence."""
    return pack_documents(
        read_table(spark, data_dir), resolve_tokenizer_path(folder=tokenizer_dir)
    ).select(
        "doc_id",
        "start",
        "length",
        F.col("checksum").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of each text under a language model trained on 90% of the texts."""
    return score_texts(read_table(spark, data_dir), _is_held_out(10))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality metrics and whether enough remains after per-source boilerplate removal."""
    return evaluate_quality(read_table(spark, data_dir)).drop("removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    training_labels = labels.filter(~_is_held_out(5)).select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = train_classifier(docs, training_labels).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0
