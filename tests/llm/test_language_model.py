"""Test the automaton's scores against a pure Python smoothed n-gram model."""

import math
import random
import zlib
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lotledger.llm import language_model, queries
from lotledger.llm.automaton import Smoothing
from lotledger.llm.language_model import score_texts
from tests.comparing import assert_same_rows, rows_of
from tests.faults import stopped_at
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, tokenize_words

END = " "


class ReferenceModel:
    def __init__(self, texts, order=3, smoothing=Smoothing()):
        self.order, self.smoothing = order, smoothing
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.normaliser = self.tokens + smoothing.added_count * (
            len(unigram_counts) + 1
        )

    def ngrams(self, text):
        tokens = (END, *tokenize_words(text), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + self.smoothing.added_count) / self.normaliser
        context_count = self.counts[ngram[:-1]]
        weight = (
            self.smoothing.max_trust
            * context_count
            / (context_count + self.smoothing.prior_count)
        )
        return weight * self.counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * self.probability(ngram[1:])

    def figures(self, text):
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
            self.tokens,
        )


def expected_scores(rows, is_training_doc, order=3):
    model = ReferenceModel(
        [text for doc_id, text, *_ in rows if is_training_doc(doc_id)], order
    )
    return [
        (doc_id, is_training_doc(doc_id), *model.figures(text))
        for doc_id, text, *_ in rows
    ]


def random_texts(count):
    rng = random.Random(1)
    lengths = rng.choices([0, 1, 2, 9, 200], k=count)
    return [" ".join(rng.choices("aaabbcdE", k=length)) for length in lengths]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks(spark, order):
    texts = [*random_texts(60), "a unseen b"]
    scores = score_texts(
        make_corpus(spark, texts), F.col("doc_id") % 3 == 1, order, block_bytes=500
    )
    assert_same_rows(
        scores,
        expected_scores(list(enumerate(texts)), lambda doc_id: doc_id % 3 == 1, order),
    )


@pytest.mark.parametrize(
    "history", [(END,), (END, "a"), ("a", "b"), ("new", "a"), ("a", "new")]
)
def test_conditional_probabilities_sum_to_one(history):
    model = ReferenceModel(random_texts(20))
    vocabulary = [*"abcde", END, "unknown"]
    assert sum(
        model.probability((*history, word)) for word in vocabulary
    ) == pytest.approx(1)


def test_edge_case_rows(odd):
    expected = expected_scores(EDGE_CASE_ROWS, lambda doc_id: doc_id not in (None, 2))
    assert_same_rows(score_texts(odd, F.col("doc_id") != 2), expected)


def test_empty_training_set_and_empty_input(spark, nothing):
    assert rows_of(score_texts(make_corpus(spark, ["a b"]), F.lit(False))) == [
        (0, False, 3, 0, 0, 0, 0)
    ]
    assert rows_of(score_texts(nothing, F.lit(True))) == []


def test_shard_count_scales_with_keys_per_ngram_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_KEYS_PER_SHARD", 100)
    exchange_spy = mock.Mock(wraps=language_model._exchange_counts)
    monkeypatch.setattr(language_model, "_exchange_counts", exchange_spy)
    texts = random_texts(60)
    scores = score_texts(make_corpus(spark, texts), F.lit(True), order=2)
    assert_same_rows(scores, expected_scores(list(enumerate(texts)), lambda _: True, 2))
    unigram_shards, bigram_shards = (
        call.args[2] for call in exchange_spy.call_args_list
    )
    assert 2 * unigram_shards < bigram_shards


def test_reads_small_input_splits_regardless_of_session_config(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    texts_df = spark.range(40, numPartitions=4).selectExpr(
        "id doc_id", "rpad(id, 1e6, 'a') text"
    )
    texts_df.write.parquet(str(tmp_path / "texts"), compression="none")
    documents = spark.read.parquet(str(tmp_path / "texts"))
    partition_counts = []

    def record_partition_count(df, _):
        partition_counts.append(df.rdd.getNumPartitions())

    with mock.patch.object(language_model, "store", record_partition_count):
        with stopped_at(language_model, "store", after=True):
            score_texts(documents, F.lit(True))
    assert partition_counts == [4]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_language_model_scores_query_matches_reference(spark, usual_dir, documents):
    result = queries.language_model_scores(spark, usual_dir).select(
        "doc_id",
        ~F.col("held_out"),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    expected = expected_scores(
        rows_of(documents), lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 != 0
    )
    assert_same_rows(result, expected)
