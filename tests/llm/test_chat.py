"""Tests that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.chat import ChatTemplate, audit_conversations, format_conversations
from paysieve.llm.queries import CHAT_TOKENIZER, chat_digests, get_tokenizer_path
from tests.helpers import collect_records, table
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<say>",
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    "\n",
    " ",
    ".",
    "a",
    "é😀",
    "assistant",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(get_tokenizer_path(CHAT_TOKENIZER))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_texts, adversarial_texts),
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(template, turns):
    text, spans = template.render(turns)
    ids, mask = template.encode(text, spans)
    assert template.turns_of(text) == turns
    assert template.learned_text(ids, mask) == "".join(
        body for role, body in turns if role == "assistant"
    )
    is_control = np.isin(ids, list(template.tokenizer.get_added_tokens_decoder()))
    assert is_control.sum() == 3 * len(turns) and not mask[is_control].any()


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="lossless"):
        ChatTemplate(get_tokenizer_path("word_bpe_49k.json"))


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("part_turns", [1024, 7], ids=["whole", "in parts"])
def test_audit_digests_match_input_rows(spark, template, part_turns):
    rows = [
        (1, 1_000 * turn, ("user", "assistant")[turn % 2], prose(turn, 5))
        for turn in range(40)
    ]
    rows += [
        (2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(3, 0, "assistant", "same")] * 20
    rows += [(4, 1, "user", "b"), (4, 1, "user", "a"), (4, None, None, "first")]
    rows += [(None, 0, "assistant", prose(1, 20_000))]
    shuffled_df = with_colliding_columns(
        table(spark, rows[::-1], TURN_SCHEMA)
    ).repartition(3)
    formatted_df = format_conversations(shuffled_df, template, part_turns)

    expected = []
    for conv_id, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        text, spans = template.render(turns)
        sizes = len(text), len(template.encode(text, spans)[0])
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1], *sizes)
        )
    assert (
        audit_conversations(formatted_df, template).orderBy("conv_id").collect()
        == expected
    )
    assert max(
        row["formatted"].count("<say>") for row in collect_records(formatted_df)
    ) == min(part_turns, 40)


def test_handles_empty_input(spark):
    assert chat_digests(table(spark, [], TURN_SCHEMA)).count() == 0
