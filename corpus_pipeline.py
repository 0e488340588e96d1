"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir). Every stage except the last preserves the `documents` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.llm.chunking import remove_repeated_chunks
from claimtally.llm.mixing import assign_cyclic_weights, mix_sources
from claimtally.llm.near_duplicates import drop_near_duplicates
from claimtally.llm.packing import pack_documents, resolve_tokenizer_path
from claimtally.llm.quality_rules import apply_quality_rules
from claimtally.llm.queries import SOURCE_WEIGHTS, read_table
from claimtally.llm.tables import materialize, unwrap_rows, workspace
from claimtally.llm.words import WORD_PATTERN
from claimtally.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lost too much text."""
    return _recompute_char_counts(apply_quality_rules(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words, and drop documents this leaves with no words."""
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_repeated_chunks(docs.select("doc_id", "text", other_columns))
    is_emptied = (F.col("removed_words") > 0) & ~F.col("text").rlike(WORD_PATTERN)
    return _recompute_char_counts(
        unwrap_rows(deduplicated.filter(~is_emptied), text=F.col("text"))
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to match their target weights. Upsampled documents keep their original ID."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 token IDs, bucketed by length."""
    return pack_documents(docs, resolve_tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="a new folder for the sequences, with one subfolder for each length",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output, partitionBy="length")


if __name__ == "__main__":
    main()
