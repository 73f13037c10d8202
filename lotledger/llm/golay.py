"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one
codeword, its *nearest* codeword. Decoding a word's one-bit neighbours gives its *nearby* codewords;
there are one or six, including the nearest. Two words within distance 2 share a nearby codeword.

A fingerprint is split into three segments. By the pigeonhole principle, if two fingerprints differ
in at most three bits, then either:

- One segment is identical and the next differs in at most two bits. The keys for this case pair
  each segment's exact value with each nearby codeword of the next segment.
- Every segment differs in one bit. In each segment, one fingerprint then has odd parity, and its
  nearby codewords include the other's nearest codeword. The keys for this case combine one codeword
  per segment: any nearby codeword for odd parity, and the nearest for even parity.

There are therefore no false negatives. A fingerprint has about 47 keys of at least 33 bits, and
unrelated fingerprints share a key with a probability of about 3e-7.
"""

from itertools import combinations

import numpy as np

from lotledger.llm.buffers import concat_ranges

MAX_DISTANCE = 3
MEAN_KEYS_PER_FINGERPRINT = 47

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_decoding_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the XOR masks and number of nearby codewords for each syndrome.

    Each mask maps a word's high bits to those of a nearby codeword, with the nearest listed first.
    """
    bits = 1 << np.arange(_WORD_BITS)
    error_patterns = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    errors = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    neighbour_masks = (
        bits ^ errors[_compute_syndromes(errors[:, None] ^ bits)]
    ) >> _CHECK_BITS
    xor_masks = np.zeros((len(errors), 6), np.int64)
    counts = np.zeros(len(errors), np.int64)
    for syndrome, error in enumerate(errors.tolist()):
        unique_masks = list(
            dict.fromkeys([error >> _CHECK_BITS, *neighbour_masks[syndrome].tolist()])
        )
        xor_masks[syndrome, : len(unique_masks)], counts[syndrome] = unique_masks, len(
            unique_masks
        )
    return xor_masks, counts


_CHANGES, _NEARBY_COUNTS = _build_decoding_table()


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys and the index of each key's source fingerprint."""
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    all_indices = np.arange(len(fingerprints))

    tables = []
    for table_id, (exact, fuzzy) in enumerate(
        zip(segments, segments[1:] + segments[:1])
    ):
        tables.append(
            _append_codewords(exact << 2 | table_id, all_indices, fuzzy, widen=True)
        )
    keys = np.full(len(fingerprints), -1)
    source_indices = all_indices
    for segment in segments:
        has_odd_parity = np.bitwise_count(segment) % 2 == 1
        keys, source_indices = _append_codewords(
            keys, source_indices, segment, widen=has_odd_parity
        )
    keys, source_indices = np.concatenate([*tables, (keys, source_indices)], axis=1)
    return keys, source_indices


def _append_codewords(
    keys: np.ndarray,
    source_indices: np.ndarray,
    words: np.ndarray,
    widen: np.ndarray | bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each key with its source word's nearest codeword, or each nearby one if ``widen``."""
    syndromes = _compute_syndromes(words)
    counts = np.where(widen, _NEARBY_COUNTS[syndromes], 1)[source_indices]
    mask_indices = concat_ranges(np.zeros_like(counts), counts)
    keys = np.repeat(keys, counts)
    source_indices = np.repeat(source_indices, counts)
    codeword_indices = (words[source_indices] >> _CHECK_BITS) ^ _CHANGES[
        syndromes[source_indices], mask_indices
    ]
    return keys << _INDEX_BITS | codeword_indices, source_indices
