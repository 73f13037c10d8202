"""Text scoring with an n-gram language model, represented as a weighted backoff automaton.

The model keeps every n-gram of the training texts, so it is about as large as the training data
and is never collected on a single node. Instead:

1. Texts are tokenised into blocks of a few megabytes.
2. For each order, every block hash-partitions its distinct n-grams and their training counts into
   shards. Each shard sums the counts and returns the totals to each block. This limits skew, as a
   frequent n-gram reaches its shard only once per block.
3. Every block builds the states and arcs that its texts can reach, and traverses them.

N-grams are identified by 64-bit hashes. They are shuffled as arrays, one row per block and shard.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    iter_ngrams_by_order,
)
from lotledger.llm.buffers import (
    find_equal_run_offsets,
    build_list_array,
    split_lowercase_words,
    pack_binary_array,
    reduce_segments,
    sort_with_indices,
    unpack_binary_array,
    xxh64,
)
from lotledger.llm.execution import (
    Columns,
    compute_num_groups,
    map_batches,
    map_chunks,
    map_groups,
    store,
    sum_column,
)
from lotledger.session import session_settings, task_count

ORDER = 3
BLOCK_BYTES = 4 * 1024**2

_KEYS_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 4
_TOKENS_PER_TASK = 4_000_000
# Spark's defaults suit cheap, narrow rows. These rows are slow to process and can be megabytes each.
_SMALL_BATCH_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}
_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, trained array<boolean>, tokens binary, word_keys binary, "
    "n_words long, n_tokens long, train_tokens long"
)
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every document with a model trained on the rows where ``learn_from`` is true.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended; a
    null or empty text has only that token. Each output row has ``doc_id``, a ``trained`` flag,
    ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probability under the unigram
    model (``base_score``) and the full model (``score``), and the corpus-wide ``train_tokens``.
    Without training rows every token is the unknown word, with probability 1. Duplicate rows are
    counted separately, other columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more.")
    spark = documents.sparkSession
    input_df = documents.select(
        "doc_id", F.coalesce(learn_from, F.lit(False)).alias("trained"), "text"
    )
    blocks = map_chunks(input_df, _tokenise, _BLOCKS_SCHEMA, block_bytes)
    with session_settings(spark, _SMALL_BATCH_CONF):
        blocks = store(
            blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
        )
        totals = blocks.groupBy().sum("n_words", "n_tokens", "train_tokens").first()
        num_words, num_tokens, num_train_tokens = (value or 0 for value in totals)
        shard_counts = _compute_shard_counts(
            spark, [num_words] + [num_tokens] * (order - 1)
        )
        count_dfs = [
            _exchange_counts(blocks, *length_and_shards)
            for length_and_shards in enumerate(shard_counts, start=1)
        ]
    vocab_size = sum_column(count_dfs[0].select("shard", "seen").distinct(), "seen")
    normaliser = num_train_tokens + smoothing.added_count * (vocab_size + 1)

    dfs = [blocks.withColumn("length", F.lit(0)), *count_dfs]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    score_block = partial(_score_block, order, shard_counts, smoothing, normaliser)
    partitioned_df = combined_df.repartition(
        task_count(spark, num_tokens, _TOKENS_PER_TASK), "block"
    )
    scores_df = map_groups(partitioned_df, "block", score_block, _SCORES_SCHEMA)
    return scores_df.withColumn("train_tokens", F.lit(num_train_tokens).cast("long"))


def _compute_shard_counts(
    spark: SparkSession, keys_by_order: Sequence[int]
) -> list[int]:
    """Return the number of shards needed per order. Each extra shard adds a row per block."""
    return [
        compute_num_groups(spark, num_keys, _KEYS_PER_SHARD)
        for num_keys in keys_by_order
    ]


def _exchange_counts(blocks: DataFrame, length: int, shards: int) -> DataFrame:
    """Return corpus-wide ``counts`` of each block's n-grams of one length, per block and shard."""
    requests_df = map_batches(
        blocks.select("block", "trained", "tokens", "n_tokens", "word_keys"),
        partial(_request_counts, length, shards),
        "block long, shard long, keys binary, counts binary",
    )
    num_partitions = task_count(blocks.sparkSession, shards, _SHARDS_PER_TASK)
    responses_df = map_groups(
        requests_df.repartition(num_partitions, "shard"),
        "shard",
        partial(_aggregate_shard_counts, _get_count_dtype(length)),
        "block long, shard long, counts binary, seen long",
    )
    return store(responses_df, "ngram-counts").withColumn("length", F.lit(length))


def _get_count_dtype(length: int) -> type:
    """Return the count dtype: unigram counts are exact, higher orders are only used as weights."""
    return np.int64 if length == 1 else np.float32


def _tokenise(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = split_lowercase_words(chunk["text"])
    encoded = words.values.dictionary_encode()
    tokens = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], END_TOKEN)
    # Words are never empty, so the empty string can represent the end token.
    word_keys = xxh64(
        pa.concat_arrays([pa.array([b""], pa.large_binary()), encoded.dictionary])
    )
    train_mask = chunk["trained"].to_numpy(zero_copy_only=False)
    yield (
        build_list_array(chunk["doc_id"], [0, len(chunk)]),
        build_list_array(chunk["trained"], [0, len(chunk)]),
        # Split token IDs into byte planes so that the high bytes compress to almost nothing.
        [
            pa.compress(
                tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
            )
        ],
        [word_keys.tobytes()],
        [len(word_keys)],
        [len(tokens)],
        [(np.diff(words.offsets) + 1)[train_mask].sum()],
    )


def _decode_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a single-row block into its tokens, word keys and text offsets."""
    byte_planes = pa.decompress(
        block["tokens"][0].as_buffer(), 4 * block["n_tokens"][0].as_py(), "zstd"
    )
    tokens = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .view(np.int32)
        .ravel()
    )
    word_keys, _ = unpack_binary_array(block["word_keys"], np.uint64)
    return (
        tokens,
        word_keys,
        np.concatenate([[0], np.flatnonzero(tokens == END_TOKEN) + 1]),
    )


def _route_keys_to_shards(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key order shared by requests and responses, and the shard IDs in that order."""
    shard_ids = (keys % np.uint64(shards)).astype(np.min_scalar_type(shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices]


def _request_counts(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens, word_keys, offsets = _decode_block(block)
        *_, ngrams = iter_ngrams_by_order(tokens, word_keys, length)
        train_mask = block["trained"].flatten().to_numpy(zero_copy_only=False)
        train_ngram_ids = ngrams.at[
            np.repeat(train_mask, np.diff(offsets)) & (ngrams.at >= 0)
        ]
        counts = np.bincount(train_ngram_ids, minlength=len(ngrams.keys)).astype(
            np.int32
        )
        sort_indices, shard_ids = _route_keys_to_shards(ngrams.keys, shards)
        shard_offsets = find_equal_run_offsets(shard_ids)
        yield (
            pa.repeat(block["block"][0], len(shard_offsets) - 1),
            shard_ids[shard_offsets[:-1]],
            pack_binary_array(ngrams.keys[sort_indices], shard_offsets),
            pack_binary_array(counts[sort_indices], shard_offsets),
        )


def _aggregate_shard_counts(total_type: type, requests: pa.Table) -> Columns:
    keys, request_offsets = unpack_binary_array(requests["keys"], np.uint64)
    keys, sort_indices = sort_with_indices(keys)
    run_offsets = find_equal_run_offsets(keys)
    counts, _ = unpack_binary_array(requests["counts"], np.int32)
    totals = reduce_segments(counts[sort_indices], run_offsets, dtype=np.int64)
    response_counts = np.empty(len(keys), total_type)
    response_counts[sort_indices] = np.repeat(totals, np.diff(run_offsets))
    return (
        requests["block"].combine_chunks(),
        requests["shard"].combine_chunks(),
        pack_binary_array(response_counts, request_offsets),
        np.full(len(requests), np.count_nonzero(totals)),
    )


def _score_block(
    order: int,
    shards: Sequence[int],
    smoothing: Smoothing,
    normaliser: float,
    rows: pa.Table,
) -> Columns:
    block = rows.slice(pc.index(rows["length"], 0).as_py(), 1)
    tokens, word_keys, offsets = _decode_block(block)
    ngrams_by_order = list(iter_ngrams_by_order(tokens, word_keys, order))
    responses = rows.select(["length", "shard", "counts"]).sort_by("shard")
    counts_by_order = [np.empty(len(ngrams.keys)) for ngrams in ngrams_by_order]
    for length, (ngrams, counts) in enumerate(
        zip(ngrams_by_order, counts_by_order), start=1
    ):
        packed_counts = responses["counts"].filter(
            pc.equal(responses["length"], length)
        )
        counts[_route_keys_to_shards(ngrams.keys, shards[length - 1])[0]], _ = (
            unpack_binary_array(packed_counts, _get_count_dtype(length))
        )

    word_probabilities = (counts_by_order[0] + smoothing.added_count) / normaliser
    automaton = BackoffAutomaton(
        ngrams_by_order, counts_by_order, word_probabilities, smoothing
    )
    return (
        block["doc_ids"][0].values,
        block["trained"][0].values,
        np.diff(offsets),
        reduce_segments((counts_by_order[0] > 0)[tokens], offsets, dtype=np.int64),
        reduce_segments(np.log10(word_probabilities)[tokens], offsets),
        reduce_segments(automaton.traverse(tokens), offsets),
    )
