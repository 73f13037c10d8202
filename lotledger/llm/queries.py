"""Predefined queries for the corpus operators, each taking a Spark session and a data directory.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Each query returns one compact row per document, with digests in
place of texts. Queries that train a model exclude one fold from training and flag it ``held_out``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import language_id, mixing, toxicity
from lotledger.llm.corpus import assign_fold, read_documents, read_table
from lotledger.llm.decontamination import find_contamination
from lotledger.llm.exact_dedup import DigestIndex, compute_document_digests
from lotledger.llm.execution import store
from lotledger.llm.language_model import score_texts
from lotledger.llm.repeated_passages import remove_repeated_passages
from lotledger.llm.simhash import find_near_duplicate_groups
from lotledger.llm.token_files import (
    SequenceFormat,
    checksum_documents,
    write_token_files,
)
from lotledger.llm.tokenizing import TextEncoder, get_tokenizer_path
from lotledger.session import scratch_folder

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1
LONG_TEXT_THRESHOLD = 2000


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 9 of 10 folds."""
    scores_df = score_texts(
        read_documents(spark, data_dir), learn_from=assign_fold(10) != 0
    )
    held_out = (~F.col("trained")).alias("held_out")
    return scores_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    model = toxicity.train_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        mixing.word_count().alias("size"),
        F.monotonically_increasing_id().alias("serial"),
    )
    sizes_df = store(sizes_df, "document-sizes")
    rates_df = mixing.compute_sampling_rates(
        sizes_df, SOURCE_WEIGHT_CYCLE, F.col("size")
    )
    sampled_df = mixing.resample_documents(sizes_df, rates_df)
    sampled_sizes_df = sampled_df.groupBy("serial").agg(F.sum("size").alias("taken"))
    plan_df = mixing.with_sampling_plan(sizes_df, rates_df).select(
        "row.*", "plan.source_size", "plan.target"
    )
    return plan_df.join(sampled_sizes_df.hint("merge"), "serial", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document statistics."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical row among texts that differ only in whitespace.

    A new index is loaded in two batches, long texts first, so that the longest duplicate is kept.
    """
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    digests_df = compute_document_digests(read_table(spark, data_dir, "documents"))
    index.append(digests_df.filter(F.col("length") >= LONG_TEXT_THRESHOLD))
    index.append(digests_df.filter(F.col("length") < LONG_TEXT_THRESHOLD))
    return index.resolve(digests_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on four fifths of the corpus."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    classifier = language_id.train_classifier(documents.filter(~held_out))
    return language_id.identify_languages(
        documents.select("doc_id", "text"), classifier
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return per-document checksums read from those files."""
    return export_and_checksum_tokens(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document of its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def export_and_checksum_tokens(documents: DataFrame) -> DataFrame:
    """Write token files to the shared scratch folder and read back each document's checksum."""
    path = scratch_folder(documents.sparkSession, "token-files")
    encoder = TextEncoder(get_tokenizer_path(TOKENIZER_FILE), by_word=True)
    write_token_files(documents, path, encoder, SequenceFormat(END_TOKEN_ID))
    return checksum_documents(documents.sparkSession, path)
