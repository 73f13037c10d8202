"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

Labels are per document, while the SVM (see ``sentence_svm``) is trained on sentences. All
sentences of a clean document are negative examples. Sentences of a toxic document are positive
examples if they contain a *cue word*: one of the words that best discriminate toxic documents.
Logistic regression maps a document's pooled sentence margins to its score.

The model is fitted on a bounded sample of labelled texts, broadcast, and applied to whole texts.
"""

import random
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.buffers import (
    find_equal_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from lotledger.llm.execution import with_computed_columns, broadcast_value, store
from lotledger.llm.sentence_svm import Sentences, SentenceSvm, fit_svm, split_sentences
from lotledger.llm.string_kernel import LandmarkKernel

_CHUNK_BYTES = 2 * 1024**2
_COMMON_WORDS = 15_000
_SPARE_HARD_NEGATIVES = 64
# A cue word must be at least this many times as frequent in toxic texts as in clean texts.
_MIN_LIFT = 6
# If the sample yields fewer significant cue words than this, use the top-ranked candidates.
_MIN_CUES = 16
# During cue selection, a text's weight decays by this factor for each selected cue it contains.
_COVERED_SHARE = 0.5
# Assumed label noise rate, so that spurious toxic labels do not flatten the logistic curve.
_UNEXPLAINED_SHARE = 0.005


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and SVM hyperparameters.

    Per class, at most ``max_documents`` whole texts totalling ``max_bytes`` are collected, and the
    SVM is trained on sentences totalling at most ``max_sentence_words``. ``cost`` is the
    soft-margin penalty, and ``disguised_share`` is the fraction of insults augmented with a typo.
    """

    max_documents: int = 4000
    max_bytes: int = 8 * 1024**2
    max_sentence_words: int = 100_000
    max_cues: int = 256
    cost: float = 4.0
    disguised_share: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and the logistic regression coefficients (``curve``) for its pooled margins."""

    svm: SentenceSvm
    curve: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        features = _pool_margins(self.svm, split_sentences(texts))
        return np.where(features[:, -1] > 0, _sigmoid(features @ self.curve), 0.0)


def train_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a sample of the documents in ``labels`` (``doc_id``, ``toxic``).

    Sampling is hash-based, so it is deterministic. Null labels and ids are ignored, conflicting
    labels resolve to toxic, and texts are deduplicated. Without toxic examples, all scores are low.
    """
    labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    clean_texts, toxic_texts = _sample_training_texts(documents, labels, config)
    is_toxic = np.repeat([False, True], [len(clean_texts), len(toxic_texts)])
    toxic_share = class_counts.get(True, 0) / max(sum(class_counts.values()), 1)
    return fit_model(
        pa.concat_arrays([clean_texts, toxic_texts]), is_toxic, toxic_share, config
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic (0 if it is null or has no words).

    All rows are preserved, including duplicates. An existing ``score`` column is replaced.
    """
    broadcast_model = broadcast_value(documents.sparkSession, model)
    return with_computed_columns(
        documents,
        [F.make_valid_utf8("text")],
        lambda texts: [broadcast_model.value.score(texts)],
        "score double",
        _CHUNK_BYTES,
    )


def fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_share: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a sample, where ``toxic_share`` is the toxic class prior in the full corpus."""
    sentences = split_sentences(texts)
    encoded = sentences.words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    text_ids = offsets_to_segment_ids(sentences.offsets[sentences.text_offsets])
    cue_ids = _select_cue_words(word_ids, text_ids, is_toxic, config.max_cues)
    hard_negative_ids = _select_hard_negatives(
        vocabulary, word_ids[~is_toxic[text_ids]], cue_ids
    )
    kernel = LandmarkKernel(
        vocabulary.take(np.concatenate([cue_ids, hard_negative_ids])).to_pylist()
    )

    is_insult = is_toxic[text_ids] & np.isin(word_ids, cue_ids)
    augmented_words = _augment_with_typos(
        sentences.words, is_insult, config.disguised_share
    )
    sentences = sentences._replace(words=augmented_words)
    clean_mask = np.repeat(~is_toxic, np.diff(sentences.text_offsets))
    toxic_mask = reduce_segments(is_insult, sentences.offsets, np.logical_or)
    svm = _fit_sentence_svm(kernel, sentences, clean_mask, toxic_mask, config)
    coefficients = _fit_logistic_regression(
        _pool_margins(svm, sentences), is_toxic, toxic_share
    )
    svm.cache.clear()
    return ToxicityModel(svm, coefficients)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[pa.Array]:
    """Collect a bounded sample of untruncated texts per class, as ``[clean, toxic]``."""
    class_filters = [F.col("toxic") == value for value in (False, True)]
    clean_labels, toxic_labels = (
        labels.filter(class_filter)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_documents)
        for class_filter in class_filters
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    candidates = documents.select("doc_id", text.alias("text")).join(
        F.broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    candidates = store(candidates.select("toxic", "text").distinct(), "toxicity-sample")
    candidates = candidates.withColumns(
        {"rank": F.xxhash64("text"), "bytes": F.octet_length("text")}
    )

    samples = []
    for class_filter in class_filters:
        class_df = candidates.filter(
            class_filter & (F.col("bytes") <= config.max_bytes)
        )
        sizes = (
            class_df.select("rank", "bytes").orderBy("rank").take(config.max_documents)
        )
        sample_size = sum(np.cumsum([row.bytes for row in sizes]) <= config.max_bytes)
        sample = class_df.filter(
            F.col("rank") <= (sizes[sample_size - 1].rank if sizes else 0)
        )
        samples.append(sample.toArrow().sort_by("rank")["text"].combine_chunks())
    return samples


def _fit_sentence_svm(
    kernel: LandmarkKernel,
    sentences: Sentences,
    clean_mask: np.ndarray,
    toxic_mask: np.ndarray,
    config: TrainingConfig,
) -> SentenceSvm:
    """Fit the SVM on a bounded sample of sentences from each class."""
    lengths = np.diff(sentences.offsets)
    sample_ids = []
    for class_mask in (clean_mask, toxic_mask):
        sentence_ids = np.flatnonzero(
            class_mask & (lengths <= config.max_sentence_words)
        )
        sentence_ids = np.random.default_rng(0).permutation(sentence_ids)
        sample_ids.append(
            sentence_ids[np.cumsum(lengths[sentence_ids]) <= config.max_sentence_words]
        )
    sample_ids = np.concatenate(sample_ids)
    words = sentences.words.take(
        concat_ranges(sentences.offsets[sample_ids], lengths[sample_ids])
    )
    return fit_svm(
        kernel,
        words,
        lengths_to_offsets(lengths[sample_ids]),
        toxic_mask[sample_ids],
        config.cost,
    )


def _augment_with_typos(
    words: pa.Array, is_insult: np.ndarray, typo_rate: float
) -> pa.Array:
    """Insert a random letter into some insults to make the SVM robust to obfuscated spellings."""
    rng = random.Random(0)
    typo_mask = is_insult & (np.random.default_rng(0).random(len(words)) < typo_rate)
    replacements = []
    for word_bytes in words.filter(typo_mask).to_pylist():
        word = word_bytes.decode(errors="replace")
        position = rng.randint(1, max(len(word) - 1, 1))
        replacements.append(
            word[:position] + rng.choice(ascii_lowercase) + word[position:]
        )
    return pc.replace_with_mask(
        words, pa.array(typo_mask), pa.array(replacements, words.type)
    )


def _select_cue_words(
    words: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray, limit: int
) -> np.ndarray:
    """Select cue words by greedy coverage of the toxic texts, so near-duplicates cannot dominate."""
    pairs = np.sort(words.astype(np.int64) << 32 | text_ids)
    pairs = pairs[find_equal_run_offsets(pairs)[:-1]]
    words, text_ids = pairs >> 32, pairs & 0xFFFFFFFF
    lifts = _compute_lifts(
        np.bincount(words, is_toxic[text_ids]), np.bincount(words), is_toxic
    )
    candidates = np.flatnonzero(lifts >= _MIN_LIFT)
    is_relevant = is_toxic[text_ids] & (lifts[words] >= _MIN_LIFT)
    words = np.searchsorted(candidates, words[is_relevant])
    text_ids = text_ids[is_relevant]

    selected = []
    log_lifts = np.log(lifts[candidates])
    text_weights = np.ones(len(is_toxic))
    for _ in range(min(limit, len(candidates))):
        best = np.argmax(log_lifts * np.bincount(words, text_weights[text_ids]))
        selected.append(best)
        log_lifts[best] = -1
        text_weights[text_ids[words == best]] *= _COVERED_SHARE
    return candidates[selected]


def _select_hard_negatives(
    vocabulary: pa.Array, clean_word_ids: np.ndarray, cue_ids: np.ndarray
) -> np.ndarray:
    """Select frequent clean words that resemble a cue word, as additional kernel landmarks."""
    frequencies = np.bincount(clean_word_ids, minlength=len(vocabulary))
    common_ids = np.setdiff1d(
        np.argsort(-frequencies, kind="stable")[:_COMMON_WORDS], cue_ids
    )
    cue_kernel = LandmarkKernel(vocabulary.take(cue_ids).to_pylist())
    similarity = cue_kernel(vocabulary.take(common_ids).to_pylist()).max(
        axis=1, initial=0
    )
    confusion_scores = similarity**2 * np.sqrt(frequencies[common_ids])
    return common_ids[
        np.argsort(-confusion_scores, kind="stable")[
            : len(cue_ids) + _SPARE_HARD_NEGATIVES
        ]
    ]


def _compute_lifts(
    toxic_counts: np.ndarray, counts: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's lift in toxic over clean texts, or 0 if it misses the significance cutoff."""
    toxic_prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    clean_counts = counts - toxic_counts
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (counts * prior))
        for observed, prior in (
            (toxic_counts, toxic_prior),
            (clean_counts, 1 - toxic_prior),
        )
    )
    frequency_ranks = np.cumsum(np.bincount(counts)[::-1])[::-1][counts]
    lifts = toxic_counts / toxic_prior / ((clean_counts + 1) / (1 - toxic_prior))
    significance = np.where(
        lifts >= _MIN_LIFT, log_likelihood_ratio - np.log(frequency_ranks), -np.inf
    )
    fallback_cutoff = np.sort(significance)[::-1][_MIN_CUES:].max(initial=-np.inf)
    return np.where(significance > min(fallback_cutoff, 0), lifts, 0)


def _pool_margins(svm: SentenceSvm, sentences: Sentences) -> np.ndarray:
    """Build per-text features: an intercept, log1p of the soft insult count and log1p of the length.

    Sentences are deduplicated by margin within each text, so repetition adds no evidence.
    """
    words, offsets, text_offsets = sentences
    margins = svm.margins(words, offsets)
    order = np.lexsort([margins, offsets_to_segment_ids(text_offsets)])
    margins = margins[order]
    lengths = np.diff(offsets)[order]
    is_first = np.zeros(len(margins) + 1, bool)
    is_first[find_equal_run_offsets(margins)] = is_first[text_offsets] = True

    insult_scores = np.maximum(margins + 1, 0) / 2
    sentence_features = np.minimum(insult_scores, insult_scores**2), lengths
    totals = [
        reduce_segments(feature * is_first[:-1], text_offsets)
        for feature in sentence_features
    ]
    return np.column_stack([np.ones(len(text_offsets) - 1), *np.log1p(totals)])


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, weighting classes to match the corpus prior."""
    class_weights = np.array([1 - toxic_share, toxic_share]) * len(is_toxic)
    weights = (class_weights / np.bincount(is_toxic, minlength=2).clip(1))[
        is_toxic.astype(int)
    ]
    coefficients = np.zeros(features.shape[1])
    ridge = 0.01
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        soft_labels = is_toxic * scores / (scores + _UNEXPLAINED_SHARE * (1 - scores))
        gradient = (
            features.T @ (weights * (scores - soft_labels)) + ridge * coefficients
        )
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        # Damp the update: a full step can overshoot when the classes are almost separable.
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
