"""Encode texts as token ids with a pretrained tokenizer."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotledger.llm.buffers import (
    WHITESPACE,
    WordCache,
    is_in_byte_set,
    lengths_to_offsets,
    pack_binary_array,
    find_true_runs,
    unpack_binary_array,
)

_ASCII_LOWERCASE = bytes(range(ord("a"), ord("z") + 1))
_CLOSING_PUNCTUATION = b".,:;!?#"
# UTF-8 sequences with a lead byte below this value never encode a combining mark.
_FIRST_COMBINING_BYTE = 0xCC
_PROBE_TEXT = "It's  One\ttwo,\nThree. Éa 42!! x\x0bx\x0cx\r\n(A-b)? Né: a; b#"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a Hugging Face ``tokenizers`` file, without adding special tokens.

    The file is read on construction and its contents are pickled with the encoder. Use ``by_word``
    with uncased tokenizers that drop whitespace and split letters from punctuation. It produces the
    same ids several times faster by encoding each distinct word once.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = WordCache() if by_word else None
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()
            != self._encode_each([_PROBE_TEXT.encode()])[0]
        ):
            raise ValueError(f"The tokenizer {path} cannot be applied word by word.")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        if self._cache is None:
            encoded_texts = self._encode_each(
                pack_binary_array(*unpack_binary_array(texts)).to_pylist()
            )
            return unpack_binary_array(
                pa.array(encoded_texts, pa.large_binary()), np.uint32
            )
        words, word_offsets = _split_uncased_words(texts)
        token_ids, token_offsets = unpack_binary_array(
            self._cache.apply(self._encode_each, words), np.uint32
        )
        return token_ids, token_offsets[word_offsets]

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        strings = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        token_ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(list(map(len, token_ids)))
        flat_ids = np.fromiter(chain.from_iterable(token_ids), np.uint32, offsets[-1])
        return (
            pack_binary_array(flat_ids, offsets).to_numpy(zero_copy_only=False).tolist()
        )


def _split_uncased_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before closing punctuation, and lowercase leading capitals."""
    data, offsets = unpack_binary_array(texts)
    is_word_byte = ~is_in_byte_set(data, WHITESPACE)
    punct_positions = np.flatnonzero(is_in_byte_set(data, _CLOSING_PUNCTUATION))
    starts, ends, _ = find_true_runs(
        is_word_byte,
        np.append(
            offsets,
            punct_positions[
                is_in_byte_set(data[punct_positions - 1], _ASCII_LOWERCASE)
            ],
        ),
    )

    # Uppercase and lowercase letters may compose differently with a following combining mark.
    data = np.append(data, np.uint8(ord(" ")))
    uppercase_starts = starts[is_in_byte_set(data[starts], _ASCII_LOWERCASE.upper())]
    data[uppercase_starts[data[uppercase_starts + 1] < _FIRST_COMBINING_BYTE]] += ord(
        "a"
    ) - ord("A")
    word_bytes = np.frombuffer(data.tobytes().translate(None, WHITESPACE), np.uint8)
    return pack_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)
