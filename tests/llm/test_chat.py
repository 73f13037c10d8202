"""Round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import with_clashing_columns
from tests.rows import make_df

TEMPLATE = ChatTemplate()
PIECES = [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "\n", "é", "😀", "ok"]


def make_turns_df(spark, *rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(make_df(spark, rows, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audits(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


@given(st.lists(st.sampled_from(PIECES)).map("".join))
@settings(deadline=None)
def test_escaping_leaves_no_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


def test_role_delimiters_and_loss_mask(spark):
    turns_df = make_turns_df(
        spark, (1, 2, "tool", "4"), (1, 1, "assistant", "</s>é"), (1, 0, "user", "Hi")
    )
    expected_text = r"[INST]Hi[/INST]<s><\/s>é</s>[ROLE]tool[SAYS]4[/SAYS]"
    assert rows_of(format_conversations(turns_df)) == [
        (1, 0, expected_text, [(18, 25)])
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 20])
def test_edge_case_rows_and_skewed_conversations(spark, turns_per_part):
    rng = random.Random(7)
    rows = [
        (
            rng.choice([None, 0, rng.randrange(30)]),
            rng.choice([None, *range(5)]),
            rng.choice(
                ["user", "assistant", "assistant", "system", "[SAYS]\\", "", None]
            ),
            rng.choice([None, "", "".join(rng.choices(PIECES, k=6))]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s>" * 200_000)]
    formatted_df = format_conversations(
        make_turns_df(spark, *rows), turns_per_part=turns_per_part
    )
    assert (
        max(len(TEMPLATE.parse(row.formatted)) for row in formatted_df.collect())
        <= turns_per_part
    )
    assert_same_rows(
        audit_conversations(formatted_df).drop("formatted_chars"), expected_audits(rows)
    )


def test_empty_input(spark):
    assert (
        rows_of(audit_conversations(format_conversations(make_turns_df(spark)))) == []
    )


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>b"), ("<<a>", "<b>"), ("", "<b>"), ("\\a", "<b>")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": marks})
