"""Arrow IPC files of fixed-length token sequences, for zero-copy reads during training.

A dataset is a directory of ``tokens-*.arrow`` files and a Parquet ``manifest`` that lists them.
Documents are concatenated in ascending ``doc_id`` order, each terminated by an end token, and the
resulting stream is split into sequences. Each row of a file is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. Only a file's last row has padding.
- ``doc_ids`` and ``doc_starts`` hold the ids and offsets of the documents that start in the row.

All record batches but the last have the same number of rows, and the file footer stores their
offsets, so any sequence of a memory-mapped file can be accessed in constant time.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.buffers import (
    iter_chunk_slices,
    build_list_array,
    lengths_to_offsets,
)
from lotledger.llm.execution import (
    SHUFFLE_CLEANUP_CONF,
    Columns,
    map_batches,
    broadcast_value,
)
from lotledger.llm.tokenizing import TextEncoder
from lotledger.session import session_settings
from lotledger.sources.filesystem import Location

_MANIFEST_SCHEMA = "file string, documents long, tokens long, sequences long"
_CHUNK_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class SequenceFormat:
    """Sequence packing settings: end and padding tokens, sequence length and batch size."""

    end_id: int
    pad_id: int = 0
    length: int = 2048
    sequences_per_batch: int = 256


class TokenFile:
    """Random access to the sequences of one file, given as a URI or an absolute path."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        source = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = len(self._reader.get_batch(0))
        num_full_batches = self._reader.num_record_batches - 1
        self._rows = num_full_batches * self._batch_rows + len(
            self._reader.get_batch(num_full_batches)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed mask, zero-copy for local files."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield the ids, token offsets in the file and tokens of documents ending in each batch."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, np.int64)
        token_ids, base_offset = np.empty(0, np.int32), 0
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            rows = (
                batch_index * self._batch_rows
                + batch["doc_starts"].value_parent_indices().to_numpy()
            )
            offsets_in_row = batch["doc_starts"].flatten().to_numpy()
            starts = np.append(
                starts, rows * batch["input_ids"].type.list_size + offsets_in_row
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            token_ids = np.concatenate(
                [token_ids, unpadded_ids.to_numpy()], dtype=np.int32, casting="unsafe"
            )

            if batch_index == self._reader.num_record_batches - 1:
                starts = np.append(starts, base_offset + len(token_ids))
            num_complete = len(starts) - 1
            yield doc_ids[:num_complete], starts[:num_complete], build_list_array(
                token_ids, starts - base_offset
            )
            doc_ids, starts, token_ids = (
                doc_ids[num_complete:],
                starts[num_complete:],
                token_ids[starts[num_complete] - base_offset :],
            )
            base_offset = starts[0]


def write_token_files(
    documents: DataFrame, path: str, encoder: TextEncoder, layout: SequenceFormat
) -> None:
    """Tokenize all documents into the new directory ``path``, one file per ``doc_id`` range.

    A null or empty text produces only the end token. Null ids sort last, and rows with duplicate
    ids are all written, ordered by text hash. Task retries are idempotent, files become visible
    only when complete, and the manifest is written last. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    output_dir = Location(spark, path)
    if output_dir.glob("*"):
        raise FileExistsError(
            f"Not writing token files to {output_dir}: it is not empty."
        )
    output_dir.make_folder()
    uri = output_dir.arrow_uri
    broadcast_encoder = broadcast_value(spark, encoder)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    manifest = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        lambda batches: _write_file(uri, broadcast_encoder.value, layout, batches),
        _MANIFEST_SCHEMA,
    )
    first_token = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        manifest.withColumn("first_token", first_token).write.parquet(
            str(output_dir / "manifest")
        )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and token ``ids``."""
    return _read(spark, path, lambda token_ids: [token_ids], "ids array<int>")


def checksum_documents(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_documents``, but return ``n_tokens`` and ``ids_crc32`` instead of ``ids``.

    The checksum is computed over the token ids as little-endian 32-bit integers.
    """

    def compute_checksums(token_ids: pa.ListArray) -> Columns:
        values = token_ids.values.to_numpy().astype("<u4")
        offsets = token_ids.offsets.to_numpy()
        return np.diff(offsets), list(map(zlib.crc32, np.split(values, offsets)[1:-1]))

    return _read(spark, path, compute_checksums, "n_tokens long, ids_crc32 long")


def _read(
    spark: SparkSession,
    path: str,
    compute_columns: Callable[[pa.ListArray], Columns],
    schema: str,
) -> DataFrame:
    input_dir = Location(spark, path)
    uri = input_dir.arrow_uri
    manifest = spark.read.parquet(str(input_dir / "manifest"))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, starts, token_ids in TokenFile(
                f"{uri}/{entry['file']}"
            ).documents():
                yield doc_ids, starts + entry["first_token"], *compute_columns(
                    token_ids
                )

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_manifest, read_files, f"doc_id long, start long, {schema}"
    )


class _SequenceWriter:
    """Packs a stream of tokenized documents into record batches of fixed-length sequences."""

    def __init__(self, sink: pa.NativeFile, layout: SequenceFormat, max_token_id: int):
        self._layout = layout
        self._ids = np.empty(
            0, np.min_scalar_type(max(max_token_id, layout.end_id, layout.pad_id))
        )
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self._ids.dtype), layout.length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self.documents = self.tokens = self.sequences = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        terminated_ids = np.insert(
            token_ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        starts = len(self._ids) + lengths_to_offsets(np.diff(offsets) + 1)[:-1]
        self._ids, self._starts = np.append(self._ids, terminated_ids), np.append(
            self._starts, starts
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.documents += len(doc_ids)
        self.tokens += len(terminated_ids)
        while len(self._ids) >= self._layout.sequences_per_batch * self._layout.length:
            self._flush(self._layout.sequences_per_batch)

    def close(self) -> None:
        if len(self._ids):
            self._flush(-(-len(self._ids) // self._layout.length))
        self._writer.close()

    def _flush(self, num_sequences: int) -> None:
        length = self._layout.length
        num_tokens = num_sequences * length
        token_ids = self._ids[:num_tokens]
        padded_ids = np.pad(
            token_ids,
            (0, num_tokens - len(token_ids)),
            constant_values=self._layout.pad_id,
        )
        doc_offsets = np.searchsorted(
            self._starts, np.arange(num_sequences + 1) * length
        )
        num_started = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(padded_ids, length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(num_tokens) < len(token_ids), length
            ),
            build_list_array(self._doc_ids[:num_started], doc_offsets),
            build_list_array(
                (self._starts[:num_started] % length).astype(np.int32), doc_offsets
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = (
            self._ids[num_tokens:],
            self._starts[num_started:] - num_tokens,
        )
        self._doc_ids = self._doc_ids[num_started:]
        self.sequences += num_sequences


def _write_file(
    uri: str,
    encoder: TextEncoder,
    layout: SequenceFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write one partition to a token file and yield its manifest row."""
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    filename = f"tokens-{TaskContext.get().partitionId():07d}.arrow"
    temp_path = f"{root}/.{filename}-{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(temp_path) as sink:
        writer = _SequenceWriter(sink, layout, encoder.vocabulary_size - 1)
        for chunk in chain([first_chunk], chunks):
            writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
        writer.close()
    fs.move(temp_path, f"{root}/{filename}")
    yield [filename], [writer.documents], [writer.tokens], [writer.sequences]
