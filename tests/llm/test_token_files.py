"""Test that token files preserve token IDs and their order, and support zero-copy reads."""

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm import queries
from lotledger.llm.token_files import (
    SequenceFormat,
    TokenFile,
    read_token_documents,
    write_token_files,
)
from lotledger.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus

PIECES = [*"aJWsÉİΣ1.,!#'\" \t\n\x0b\x1c\x85\xa0̸̌̊<|", "'ll", "<|endoftext|>"]


@cache
def tokenizer(name=queries.TOKENIZER_FILE):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder():
    return TextEncoder(get_tokenizer_path(queries.TOKENIZER_FILE), by_word=True)


def plain_ids(text, name=queries.TOKENIZER_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.none() | st.text() | st.lists(st.sampled_from(PIECES)).map("".join)))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    name = "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(get_tokenizer_path(name), by_word=True)
    ids, _ = TextEncoder(get_tokenizer_path(name)).encode(pa.array(["Two  Words\n"]))
    assert ids.tolist() == plain_ids("Two  Words\n", name)


def test_edge_case_rows_round_trip_in_order(spark, odd, tmp_path):
    layout = SequenceFormat(end_id=1, length=7, sequences_per_batch=50)
    write_token_files(odd, str(tmp_path), encoder(), layout)
    actual = read_token_documents(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*plain_ids(text), 1]) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        -7,
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        9,
        2**40,
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd, str(tmp_path), encoder(), layout)


@pytest.mark.parametrize("documents", [12, 13])
def test_sequences_support_zero_copy_random_access(
    spark, tmp_path, configure, documents
):
    configure({"spark.sql.shuffle.partitions": "1"})
    layout = SequenceFormat(end_id=1, pad_id=9, length=4, sequences_per_batch=3)
    write_token_files(
        make_corpus(spark, ["a b"] * documents), str(tmp_path), encoder(), layout
    )
    token_stream = [*plain_ids("a b"), 1] * documents
    (path,) = tmp_path.glob("*.arrow")
    token_file = TokenFile(str(path))
    assert len(token_file) == -(-len(token_stream) // 4)
    for index in reversed(range(len(token_file))):
        ids, mask = token_file[index]
        unpadded_ids = token_stream[4 * index : 4 * index + 4]
        assert (
            ids.tolist() == unpadded_ids + [9] * (4 - len(unpadded_ids))
            and not ids.flags.writeable
        )
        assert mask.to_pylist() == [
            position < len(unpadded_ids) for position in range(4)
        ]
    assert read_token_documents(spark, str(tmp_path)).count() == documents


def test_empty_input(nothing):
    assert rows_of(queries.export_and_checksum_tokens(nothing)) == []


def test_token_checksums_query_matches_reference(spark, usual_dir, documents):
    expected, start = [], 0
    for row in documents.orderBy("doc_id").collect():
        ids = np.array([*plain_ids(row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_checksums(spark, usual_dir), expected)
