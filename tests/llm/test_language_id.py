"""Test language identification on held-out texts and filtering of undetermined languages."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm import language_id, queries
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, pad_rows


def test_ngram_counts_match_reference():
    texts = ["Banana, BANANA!", None, "", "é😀 12 É", "a"]
    _, counts, offsets = language_id.count_ngrams(pa.array(texts))
    for text, actual in zip(texts, np.split(counts, offsets[1:-1])):
        normalized = re.sub(r"[ -@]+", " ", f" {text or ''} ".lower())
        ngrams = [
            normalized[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(normalized) - size + 1)
        ]
        assert sorted(actual) == sorted(Counter(ngrams).values())


def test_edge_case_rows(odd):
    classifier = language_id.train_classifier(odd)
    assert classifier.languages == ["de", "en", "xx"]
    predictions = language_id.identify_languages(odd, classifier).collect()
    undetermined = {
        (row.text, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {
        (None, 0),
        ("", 0),
        (" \t\r\n\x0b\x0c", 0),
        ("123 ... 456", 0),
    }
    assert all(0 <= row.score <= 1 for row in predictions)

    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    assert_same_rows(
        language_id.filter_by_language_score(odd, classifier),
        pad_rows(rows_with_letters),
    )


def test_tie_resolves_alphabetically_and_is_filtered_out(spark):
    documents = make_corpus(spark, ["same"] * 3).withColumn(
        "lang", F.expr("chr(122 - doc_id)")
    )
    classifier = language_id.train_classifier(documents)
    prediction = language_id.identify_languages(documents, classifier).first()
    assert (prediction.lang_pred, prediction.score) == ("x", pytest.approx(1 / 3))
    assert rows_of(language_id.filter_by_language_score(documents, classifier)) == []


def test_empty_training_set(odd, nothing):
    classifier = language_id.train_classifier(nothing)
    assert rows_of(language_id.identify_languages(nothing, classifier)) == []
    assert rows_of(language_id.filter_by_language_score(odd, classifier)) == []


def test_rejects_too_many_languages(spark):
    training_df = spark.range(600).selectExpr("id AS lang", "'text' AS text")
    with pytest.raises(ValueError, match="more than"):
        language_id.train_classifier(training_df)


def test_query_is_accurate_on_held_out_documents(spark, usual_dir, documents):
    predictions = (
        queries.document_languages(spark, usual_dir).join(documents, "doc_id").collect()
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert (
        len(predictions) == documents.count()
        and len(is_correct) > 20
        and np.mean(is_correct) >= 0.95
    )
