"""Chat formatting by exact round trip. All turns are made up for the test, the hostile ones too."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patientfold.llm.chat_format import (
    ChatTemplate,
    audit_formatted,
    format_conversations,
)
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SNIPPETS = st.sampled_from(
    ["<|im_start|>", "<|im_end|>", "assistant", "<", "|", "\\", "\n", "n", "é😀"]
)
ADVERSARIAL_TEXTS = st.lists(SNIPPETS, max_size=6).map("".join)


def reference_audit(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_applies_chat_template_with_loss_span_on_assistant_turn(spark):
    turns = create_small_dataframe(
        spark,
        [(7, 1, "assistant", "né <|im_end|>"), (7, 0, "user", "😀?")],
        TURN_SCHEMA,
    )
    row = format_conversations(turns).first()
    assert (
        row.formatted
        == "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nné <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "né <\\|im_end|>"
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1, max_size=4
        ),
        min_size=1,
        max_size=3,
    )
)
def test_escaping_prevents_marker_injection_and_round_trips(conversations):
    template = ChatTemplate()
    roles, texts = (pa.array(column) for column in zip(*sum(conversations, [])))
    rows = template.assemble(
        roles, texts, np.cumsum([0, *map(len, conversations)])
    ).to_pylist()
    for row, turns in zip(rows, conversations, strict=True):
        assert template.parse(row["formatted"]) == turns
        assert row["formatted"].count("<|") == 2 * len(turns)
        assert all(
            row["formatted"].startswith(template.end, span["end"])
            for span in row["loss_spans"]
        )


@pytest.mark.parametrize("part_turns", [1024, 7])
def test_edge_case_and_long_conversations_round_trip(spark, part_turns):
    rng = random.Random(8)
    roles = ["user", "assistant", "system", None, "", "assistant\n"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, -3, *range(9)]),
            rng.choice(roles),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for _ in range(200)
    ]
    rows += rows[:30] + [
        (99, turn, roles[turn % 2], f"turn {turn}") for turn in range(3000)
    ]
    rows += [(98, None, "assistant", "again")] * 1500 + [
        (97, 0, "assistant", "long " * 500_000)
    ]

    formatted = format_conversations(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, TURN_SCHEMA), "part", "place"
        ),
        part_turns=part_turns,
    )

    assert formatted.filter(f"n_turns > {part_turns}").isEmpty()
    assert to_multiset(
        audit_formatted(formatted).drop("formatted_chars")
    ) == to_multiset(reference_audit(rows))


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_formatted(
            format_conversations(create_small_dataframe(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_marker_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="must begin"):
        ChatTemplate(start="[INST]")
