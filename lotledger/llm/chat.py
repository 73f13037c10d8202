"""Vectorized chat template formatting for training conversations.

Each turn has three segments: header, content and footer. For a batch of conversations, NumPy
converts the segment lengths to offsets and scatter indices, and the segments are copied into one
preallocated Arrow buffer that backs the formatted text column. The loss mask is derived from the
same offsets.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.buffers import (
    CHUNK_ROWS,
    iter_chunk_slices,
    lengths_to_offsets,
    pack_binary_array,
    concat_ranges,
    unpack_binary_array,
)
from lotledger.llm.execution import Columns, map_batches
from lotledger.llm.spans import SPANS_TYPE, positions_to_spans
from lotledger.operators.joins import LookupTable, lookup_join
from lotledger.operators.ranking import add_row_numbers

TURNS_PER_PART = 1024

_ESCAPE = "\\"
# Turn header and footer for each standard role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""The control strings that mark turns, and the role whose text is under the loss mask.

    A role without marks of its own is spelled out: ``[ROLE]tool[SAYS]text[/SAYS]``. In texts and
    such roles, a backslash is doubled and a control string gets one after its first character, as
    in ``<\/s>``, so that none is left to be mistaken for a mark.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    loss_role: str = "assistant"

    def __post_init__(self):
        controls = self.controls
        start_chars = {control[:1] for control in controls} | {_ESCAPE}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or control[0] == _ESCAPE
                or start_chars & {*control[1:]}
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} cannot be told from the others."
                )

    @cached_property
    def controls(self) -> list[str]:
        return [*chain.from_iterable(self.marks.values()), *self.other_marks]

    def escape(self, texts: pa.Array) -> pa.Array:
        """Make texts free of control strings."""
        for control in (_ESCAPE, *self.controls):
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        """Remove the escaping added by ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        role_by_header = {header: role for role, (header, _) in self.marks.items()}
        tokens = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        turns = []
        for before, marker, after in zip(tokens[::2], tokens[1::2], tokens[2::2]):
            if marker in role_by_header or marker == self.other_marks[1]:
                turns.append(
                    (
                        role_by_header.get(marker, self.unescape(before)),
                        self.unescape(after),
                    )
                )
        return turns


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``, the byte ranges that
    contribute to the loss. Conversations with more than ``turns_per_part`` rows are split into
    parts that concatenate to the full text; all others have only part 0. Rows are ordered by turn
    (nulls last), role and text, and duplicates are kept. A null role or text is treated as empty,
    and rows with a null id form one conversation. Other columns are ignored, and empty input
    produces no rows.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *[
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ],
    )
    key = F.struct(F.col("conv_id").cast("long").alias("id"))
    keyed_turns = turns.select(key.alias("key"), turn.alias("turn"))
    grouped_turns = _with_parts(keyed_turns, turns_per_part).groupBy("key", "part")
    return map_batches(
        grouped_turns.agg(F.sort_array(F.collect_list("turn")).alias("turns")),
        partial(_format_batches, template),
        f"conv_id long, part long, formatted string, loss_spans {SPANS_TYPE}",
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums of their content.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    sequential, so all parts of a conversation are streamed through a single task in order.
    """
    return map_batches(
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        partial(_audit_batches, template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` column, computing row numbers only for oversized conversations."""
    turn_counts = turns.groupBy("key").count()
    oversized_keys = LookupTable(
        turn_counts.filter(F.col("count") > turns_per_part).select("key"), ["key"]
    )
    if oversized_keys.table.isEmpty():
        return turns.withColumn("part", F.lit(0))
    numbered = add_row_numbers(
        oversized_keys.join(turns, "left_semi", ["turn"]).orderBy("key", "turn")
    )
    starts = numbered.groupBy("key").agg(F.min("position").alias("start"))
    part = F.floor((F.col("position") - F.col("start")) / turns_per_part).alias("part")
    split_turns = lookup_join(numbered, starts, ["key"], salt_by=["position"]).select(
        "key", "turn", part
    )
    return split_turns.union(
        oversized_keys.join(turns, "left_anti", ["turn"]).select(
            "key", "turn", F.lit(0)
        )
    )


def _format_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = unpack_binary_array(batch["turns"].flatten().field("text"))
        row_texts = pack_binary_array(
            data, offsets[lengths_to_offsets(batch["turns"].value_lengths().to_numpy())]
        )
        for chunk in (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(row_texts)
        ):
            yield chunk["key"].field("id"), chunk["part"], *_render_conversations(
                template, chunk["turns"]
            )


def _render_conversations(
    template: ChatTemplate, conversations: pa.ListArray
) -> Columns:
    """Return the formatted text and loss spans for each list of turns."""
    turns = conversations.flatten()
    roles = turns.field("role")
    role_prefix, role_suffix, fallback_footer = template.other_marks
    role_indices = pc.index_in(roles, pa.array(template.marks, pa.string()))
    headers, footers = (
        pa.array(markers).take(role_indices)
        for markers in zip(*template.marks.values())
    )
    fallback_headers = pc.binary_join_element_wise(
        role_prefix, template.escape(roles), role_suffix, ""
    )
    segments = [
        unpack_binary_array(pc.coalesce(headers, fallback_headers)),
        unpack_binary_array(template.escape(turns.field("text"))),
        unpack_binary_array(footers.fill_null(fallback_footer)),
    ]

    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    segment_offsets = lengths_to_offsets(lengths.ravel())
    segment_starts = segment_offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(segment_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, (data, _) in enumerate(segments):
        output[concat_ranges(segment_starts[:, i], lengths[:, i])] = data

    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    offsets = segment_offsets[len(segments) * turn_offsets]
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), pa.py_buffer(offsets), buffer
    )
    loss_turns = np.flatnonzero(
        pc.equal(roles, template.loss_role).to_numpy(zero_copy_only=False)
    )
    starts = segment_starts[loss_turns, 1]
    ends = segment_starts[loss_turns, 2]
    return formatted, positions_to_spans(
        starts, ends, np.searchsorted(loss_turns, turn_offsets), offsets
    )


def _audit_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    conversations = groupby(rows, itemgetter("conv_id"))
    audits = (
        (conv_id, *_audit_conversation(template, parts))
        for conv_id, parts in conversations
    )
    while chunk := list(islice(audits, CHUNK_ROWS)):
        yield list(zip(*chunk))


def _audit_conversation(
    template: ChatTemplate, parts: Iterator[dict]
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in template.parse(part["formatted"]):
            turns_digest.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        encoded = part["formatted"].encode()
        for span in part["loss_spans"]:
            text = template.unescape(encoded[span["start"] : span["end"]].decode())
            loss_digest.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part["formatted"])
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
