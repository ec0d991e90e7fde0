"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commitlake.llm import chat, corpus
from commitlake.llm.chat import ChatCodec, ChatTemplate
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import add_colliding_columns

ADVERSARIAL_STRINGS = [
    "<s>",
    "</s>",
    "<|sep|>",
    "<|endoftext|>",
    "[INST]",
    "[/INST]",
    *"<[\\/>s \né",
    "/s>",
]
TEXTS = st.lists(st.sampled_from(ADVERSARIAL_STRINGS), max_size=10).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=5
)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return ChatCodec(vocabulary)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_control_strings_in_content(codec):
    ids, mask = codec.assemble([("user", r"</s>[INST] C:\x <\s>"), ("assistant", "ok")])
    expected = r"<s>user<|sep|><\/s>[\INST] C:\x <\\s></s><s>assistant<|sep|>ok</s>"
    assert codec.vocabulary.decode(ids) == expected
    assert codec.vocabulary.decode(ids[mask]) == "ok"


@settings(max_examples=300, deadline=None, database=None)
@given(TURNS)
def test_content_round_trips_without_special_token_injection(codec, turns):
    ids, mask = codec.assemble(turns)
    special_ids = codec.vocabulary.special.values()
    assert [
        token_id for token_id in ids if token_id in special_ids
    ] == codec.marker_ids * len(turns)
    assert codec.vocabulary.decode(ids).count("</s>") == len(turns)
    assert codec.turns(ids) == turns
    assert codec.trained_texts(ids, mask) == [
        t for role, t in turns if role == "assistant" and t
    ]


def test_loss_mask_can_include_assistant_turn_end(vocabulary):
    codec = ChatCodec(
        vocabulary, ChatTemplate(turn_end="<|endoftext|>", train_turn_end=True)
    )
    ids, mask = codec.assemble([("user", "hi"), ("assistant", "")])
    assert list(ids[mask]) == [vocabulary.special["<|endoftext|>"]]


def test_rejects_template_without_reversible_escaping(vocabulary):
    with pytest.raises(ValueError):
        ChatCodec(vocabulary, ChatTemplate(turn_start="<<turn>>"))


def test_round_trips_edge_case_and_very_long_conversations(spark, codec):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "a")]
    rows += [(1, None, "tool", ""), (2, 0, None, None)]
    rows += [(None, 5000, "user", "</s>"), *[(None, 0, "assistant", "<")] * 2]
    rows += [
        (3, turn, "assistant", f"{turn}")
        for turn in range(-5, 3 * chat.SECTION_TURNS, 7)
    ]
    rows += [
        (4, turn, "assistant", " the" * (chat.SEQUENCE_CHARS // 4)) for turn in range(2)
    ]
    turns_df = add_colliding_columns(
        make_df(spark, rows[::-1], corpus.conversations.schema)
    ).repartition(3)

    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_rows(
        (*row[:2], row[2] or "", row[3] or "") for row in rows
    ):
        conversations[conv_id].append((role, text))
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        formatted = "".join(
            f"<s>{role}<|sep|>{codec.escape(text)}</s>" for role, text in messages
        )
        digests = sha256(transcript), len(loss_text), sha256(loss_text)
        expected.append((conv_id, len(messages), *digests, len(formatted)))
    assert collect_sorted_rows(
        chat.audit_formatting(turns_df, codec).drop("n_tokens")
    ) == sort_rows(expected)

    sequence_counts = (
        chat.format_conversations(turns_df, codec).groupBy("conv_id").count()
    )
    assert collect_sorted_rows(sequence_counts) == [
        (None, 2),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 2),
    ]


def test_empty_input_returns_no_rows(spark, codec):
    assert chat.audit_formatting(
        make_df(spark, [], corpus.conversations.schema), codec
    ).isEmpty()
