"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts on Spark. The model is a matrix of languages by
hash buckets, whose size does not depend on the corpus; it is broadcast, and each task multiplies
it with the sparse counts of a batch of texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.buffers import (
    iter_chunk_slices,
    find_equal_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    unpack_binary_array,
)
from lotledger.llm.execution import (
    Columns,
    with_computed_columns,
    map_batches,
    broadcast_value,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
# Caps the broadcast matrix at 256 MB.
MAX_LANGUAGES = 512

_NUM_BUCKETS = 1 << BUCKET_BITS
_SPACE = ord(" ")
_ASCII_NON_ALPHA_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model with a log prior and hash bucket log-likelihoods for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        buckets, counts, offsets = count_ngrams(texts)
        text_log_likelihoods = [
            reduce_segments(row[buckets] * counts, offsets)
            for row in self.log_likelihoods
        ]
        log_joint = np.stack(text_log_likelihoods, axis=1) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, posterior, 0.0
        )


def train_classifier(
    labelled_df: DataFrame, smoothing: float = 0.1
) -> LanguageClassifier:
    """Train a classifier on the ``text`` of every row with a non-null ``lang``."""
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = sorted(doc_counts)

    totals = (
        map_batches(
            labelled_df, _count_by_language, "lang string, bucket int, count long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    # Ignore buckets unseen in training; smoothing them would favour the rarest language.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    counts[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    priors = np.array([doc_counts[language] for language in languages]) / sum(
        doc_counts.values()
    )
    return LanguageClassifier(languages, np.log(priors), counts)


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, breaking ties by ascending language name.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    classifier had no training data. All rows are kept, and columns with these names are replaced.
    """
    broadcast_classifier = broadcast_value(documents.sparkSession, classifier)
    return with_computed_columns(
        documents,
        [F.make_valid_utf8("text")],
        lambda texts: broadcast_classifier.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_by_language_score(
    documents: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return rows identified as a known language with a score of at least ``min_score``, as is."""
    scored_df = identify_languages(
        documents.select("text", F.struct("*").alias("row")), classifier
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.filter(is_accepted).select("row.*")


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's n-gram counts as a sparse CSR matrix: buckets, counts and row offsets.

    Case is ignored, and each run of non-letter ASCII characters is collapsed to one space.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")), "", " "
    )
    normalised = (
        unpack_binary_array(padded)[0].tobytes().translate(_ASCII_NON_ALPHA_TO_SPACE)
    )
    code_points = np.frombuffer(normalised.decode().encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    row_prefixes = offsets_to_segment_ids(offsets, np.uint32)[keep_mask] << BUCKET_BITS

    flat_indices = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for char_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[char_offset:]
        ) * np.uint32(0x9E3779B1)
        within_text = row_prefixes[: len(hashes)] == row_prefixes[char_offset:]
        flat_indices.append(
            (row_prefixes[char_offset:] | hashes >> (32 - BUCKET_BITS))[within_text]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_offsets = find_equal_run_offsets(flat_indices)
    flat_indices = flat_indices[run_offsets[:-1]].astype(np.int64)
    row_offsets = np.searchsorted(
        flat_indices, np.arange(len(texts) + 1) << BUCKET_BITS
    )
    return flat_indices & (_NUM_BUCKETS - 1), np.diff(run_offsets), row_offsets


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk_slice in iter_chunk_slices(texts):
                buckets, counts, _ = count_ngrams(texts[chunk_slice])
                np.add.at(totals[language], buckets, counts)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.repeat(language, len(buckets)), buckets, counts[buckets]
