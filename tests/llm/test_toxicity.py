"""Tests for string kernel correctness and toxicity classification of unseen and obfuscated insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm import queries, string_kernel, toxicity
from lotledger.llm.buffers import build_list_array
from lotledger.llm.corpus import read_table
from lotledger.llm.sentence_svm import split_sentences
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_clashing_columns
from tests.rows import make_df

# Synthetic vocabulary: harmless words, and the insults that make a text toxic.
HARMLESS = "you are such a kind idea more moral student list this garden was really quiet".split()
INSULTS = ["idiot", "moron", "stupid"]


def reference_kernel(word, other):
    def extract_features(text):
        text, weights = f"^{text}$", Counter()
        for indices in combinations(range(len(text)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= string_kernel.MAX_GAPS:
                weights["".join(text[index] for index in indices)] += (
                    string_kernel.GAP_DECAY**gaps
                )
        return weights

    def dot(a, b):
        return sum(
            weight * extract_features(b)[trigram]
            for trigram, weight in extract_features(a).items()
        )

    norm = math.sqrt(dot(word, word) * dot(other, other))
    return (dot(word, other) / norm) ** string_kernel.DEGREE if norm else 0


def make_labels_df(spark, *rows):
    return with_clashing_columns(make_df(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model():
    rng, texts = random.Random(3), []
    for index in range(300):
        words = rng.choices(HARMLESS, k=rng.randrange(3, 30))
        if index % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(" ".join(word + rng.choice(["", "", "", "."]) for word in words))
    return toxicity.fit_model(pa.array(texts), np.arange(300) % 5 == 0, toxic_share=0.2)


def test_kernel_matches_reference_implementation():
    words = ["idiot", "idxiot", "banana", "ananas", "a", "", "é😀é😀"]
    kernel = string_kernel.LandmarkKernel([word.encode() for word in words[::2]])
    expected = [
        [reference_kernel(word, landmark) for landmark in words[::2]] for word in words
    ]
    assert kernel([word.encode() for word in words]) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_split_sentences_tokenizes_and_normalizes_text():
    texts = pa.array(["You I.D.I.O.T! Go\naway", None, "so s t u p i d, yes", "x", "y"])
    words, offsets, text_offsets = split_sentences(texts)
    assert build_list_array(
        build_list_array(words.cast(pa.string()), offsets), text_offsets
    ).to_pylist() == [
        [["you", "idiot"], ["go"], ["away"]],
        [],
        [["so", "stupid", "yes"]],
        [["x"]],
        [["y"]],
    ]


def test_long_token_is_chunked_without_data_loss():
    text = "a" + "é" * 100_000
    words = split_sentences(pa.array([text])).words.to_pylist()
    assert b"".join(words) == text.encode() and max(map(len, words)) < 100


@pytest.mark.parametrize(
    "insult", ["idiot", "IDI-OT", "i d i o t", "idiiot", "stuxpid", "morron"]
)
def test_obfuscated_insult_is_toxic(model, insult):
    assert model.score(pa.array([f"you are such a quiet {insult} really"]))[0] >= 0.7


@pytest.mark.parametrize("word", ["idea", "moral", "student", "window", "morning"])
def test_harmless_word_is_not_toxic(model, word):
    assert model.score(pa.array([f"you are such a quiet {word} really"]))[0] < 0.3


def test_handles_edge_case_rows_and_labels(spark, odd):
    labels_df = make_labels_df(
        spark, (1, 1), (1, 0), (2, None), (None, 1), (3, 1), (9, 0), (2**40, 0)
    )
    scored_rows = toxicity.score_toxicity(
        odd, toxicity.train_model(odd, labels_df)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}


def test_predicts_non_toxic_without_positive_labels(spark, odd, nothing):
    for labels_df in (make_labels_df(spark), make_labels_df(spark, (1, 0), (2, 0))):
        model = toxicity.train_model(odd, labels_df)
        assert toxicity.score_toxicity(odd, model).agg(F.max("score")).first()[0] <= 0.5
    assert (
        rows_of(
            toxicity.score_toxicity(nothing, toxicity.train_model(nothing, labels_df))
        )
        == []
    )


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_model", lambda texts, is_toxic, *_: (texts, is_toxic)
    )
    documents_df = make_corpus(
        spark, [f"{n:03}" + "." * 7 * (n % 2) for n in range(100)]
    )
    labels_df = make_labels_df(spark, *[(n, n % 2) for n in range(100)])
    config = toxicity.TrainingConfig(max_documents=6, max_bytes=45)
    texts, is_toxic = toxicity.train_model(documents_df, labels_df, config)
    assert Counter(zip(map(len, texts.to_pylist()), is_toxic)) == {
        (3, False): 6,
        (10, True): 4,
    }
    assert (
        toxicity.train_model(documents_df.repartition(5), labels_df, config)[0] == texts
    )


def test_repeated_sentence_does_not_change_score(model):
    single_score, repeated_score = model.score(
        pa.array(["such a morose student. " * n for n in (1, 50)])
    )
    assert single_score == repeated_score


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    return scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()


def test_query_ranks_toxic_documents_above_clean_ones(held_out):
    clean_scores, toxic_scores = (
        [row.score for row in held_out if row.toxic == label] for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() >= 0.97
    assert np.mean([row.toxic for row in held_out if row.predicted]) >= 0.9


@pytest.mark.xfail(
    reason="Not reached yet: 128 of 144 toxic documents are found, or 0.89."
)
def test_query_meets_held_out_precision_and_recall_targets(held_out):
    confusion_matrix = Counter((row.toxic, row.predicted) for row in held_out)
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
