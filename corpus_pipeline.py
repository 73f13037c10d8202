"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last return input rows unmodified, so extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.llm import language_id, mixing
from lotledger.llm.corpus import read_table
from lotledger.llm.decontamination import drop_contaminated
from lotledger.llm.execution import store
from lotledger.llm.queries import SOURCE_WEIGHT_CYCLE, export_and_checksum_tokens
from lotledger.llm.simhash import drop_near_duplicates
from lotledger.session import ensure_min_partitions


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on documents with a ``lang`` label, then filter by language score.

    Texts that are null or contain no letters are dropped. A null ``lang`` alone does not drop a row.
    """
    docs = ensure_min_partitions(docs)
    return language_id.filter_by_language_score(
        docs, language_id.train_classifier(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def drop_benchmark_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return mixing.mix_sources(docs, SOURCE_WEIGHT_CYCLE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return one row per exported document, including each copy."""
    return export_and_checksum_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
