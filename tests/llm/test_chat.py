"""Chat formatting tests. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from plumbline.llm.chat_template import (
    FALLBACK_DELIMITERS,
    ROLE_DELIMITERS,
    ChatTemplate,
    Turn,
)
from tests.support.results import as_multiset, max_partition_fraction

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    "<s>",
    *FALLBACK_DELIMITERS,
    *[token for pair in ROLE_DELIMITERS.values() for token in pair],
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<[&#;/s> \né", "&#60;", "&#38;"])
).map("".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from([*ROLE_DELIMITERS]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_turns_round_trip_and_rendered_content_has_no_control_tokens(turns):
    template = ChatTemplate()
    text = template.begin + template.render(turns)[0]
    parsed = template.parse(text)
    assert [item.turn for item in parsed] == turns
    assert not any(
        token in text[start:end] for _, start, end in parsed for token in CONTROL_TOKENS
    )


def test_escaping_is_minimal_and_limited_to_conflicting_turns():
    turns = [Turn("user", "a < b && [c]"), Turn("assistant", "a < b </s>")]
    expected = "[INST]a < b && [c][/INST][REPLY]a < b &#60;/s></s>"
    assert ChatTemplate().render(turns)[0] == expected


def test_escapes_content_that_forms_control_token_with_adjacent_delimiter():
    template = ChatTemplate(role_marks={"user": ("@@", "%%")})
    assert template.render([Turn("user", "100%")])[0] == "@@100&#37;%%"


@pytest.mark.parametrize(
    "text", ["x", "[INST]a", "[INST]a</s>", "[INST]a[/INST] ", "[/INST]"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        ChatTemplate().parse(text)


def test_edge_case_rows_sort_deterministically_and_loss_mask_covers_assistant_text(
    cluttered,
):
    rows = [(1, 2, "user", "b"), (1, 2, "assistant", "😀"), (1, None, None, "n")]
    turns_df = cluttered(
        SCHEMA, [*rows, rows[1], (1, 3, "user", None), (None, 0, "user", "lost")]
    )
    ((conv_id, *_, text, spans),) = format_conversations(turns_df).collect()
    reply = "[REPLY]😀</s>"
    assert text == f"<s>[ROLE][TEXT]n[/ROLE]{reply}{reply}[INST]b[/INST][INST][/INST]"
    assert (conv_id, [text[start:end] for start, end in spans]) == (1, ["😀", "😀"])
    assert format_conversations(cluttered(SCHEMA)).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_large_conversation_is_split_across_partitions_and_round_trips(cluttered):
    turns = [Turn(["user", "assistant"][i % 2], f"</s> {i}") for i in range(2_000)]
    turns.append(Turn("assistant", "long [INST] " * 100_000))
    turns_df = cluttered(
        SCHEMA, [(7, 1_000 + i, *turn) for i, turn in enumerate(turns)]
    )
    split_df = format_conversations(turns_df, block_turns=16, part_characters=100)
    assert max_partition_fraction(split_df) < 0.25
    sorted_parts = sorted(split_df.collect())
    assert (
        "".join(row.text for row in sorted_parts)
        == "<s>" + ChatTemplate().render(turns)[0]
    )
    assert [row for row in sorted_parts if row.is_last] == sorted_parts[-1:]

    unsplit_df = format_conversations(
        turns_df, block_turns=10**6, part_characters=10**9
    )
    digests = [
        as_multiset(digest_conversations(parse_conversations(df)))
        for df in (split_df, unsplit_df)
    ]
    assert digests[0] == digests[1]


def test_digests_are_independent_of_part_and_block_boundaries(cluttered):
    short_texts = ["é😀", "", "a\x00</s>"]
    long_texts = ["x" * 200, "😀" * 200, "end"]
    cases = [
        (short_texts, [0, 1, 2]),
        (long_texts, [0, 1, 2]),
        (short_texts, [0, 9, 99]),
        (short_texts, [40, 41, 42]),
    ]
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, (texts, turn_numbers) in enumerate(cases)
        for turn, text in zip(turn_numbers, texts)
    ]
    formatted_df = format_conversations(
        cluttered(SCHEMA, rows), block_turns=8, part_characters=100
    )
    assert as_multiset(formatted_df.groupBy("conv_id").count()) == as_multiset(
        [(0, 1), (1, 3), (2, 3), (3, 1)]
    )

    expected = []
    for conv_id, (texts, _) in enumerate(cases):
        transcript, loss_text = "".join(
            f"assistant\n{text}\n" for text in texts
        ), "".join(texts)
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append((conv_id, 3, turns_digest, len(loss_text), loss_digest))
    digests_df = digest_conversations(parse_conversations(formatted_df))
    assert as_multiset(digests_df.drop("formatted_chars")) == as_multiset(expected)
