"""Tests for turn spans and loss masks with arbitrary chat templates. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from roadmart.llm import chat, chat_template, digests
from roadmart.llm.chat_template import CONTROL_STRINGS, Turn
from tests import support
from tests.llm.made_up import generate_text, with_colliding_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIALOGUE = [
    Turn("user", "ok"),
    Turn("assistant", "(hm) ok"),
    Turn("user", ""),
    Turn("assistant", "(so) assistant"),
]

adversarial_texts = st.lists(
    st.sampled_from(
        [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "|im_end|>", "\n", "0", "é"]
    )
).map("".join)


def get_span_texts(rendered: chat.RenderedConversation) -> list[str]:
    return [
        rendered.formatted[span.text_start : span.text_end] for span in rendered.spans
    ]


@given(
    st.lists(
        st.builds(Turn, adversarial_texts, adversarial_texts), min_size=1, max_size=4
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_control_strings_are_escaped_and_turns_round_trip(turns):
    rendered = chat.locate_turns(turns, chat_template.render)
    assert (
        chat_template.parse_turns(rendered.formatted) == turns
        and not rendered.rewrites_history
    )
    assert list(map(chat_template.unescape, get_span_texts(rendered))) == [
        turn.text for turn in turns
    ]
    assert not any(
        control in text
        for control in CONTROL_STRINGS
        for text in get_span_texts(rendered)
    )
    assert (
        "".join(rendered.formatted[span.start : span.end] for span in rendered.spans)
        == rendered.formatted
    )


def test_locates_spans_when_template_transforms_text():
    rendered = chat.locate_turns(
        DIALOGUE,
        lambda turns: "".join(f"{role}: {text.upper()}\n" for role, text in turns),
    )
    assert (
        get_span_texts(rendered) == ["OK", "(HM) OK", "", "(SO) ASSISTANT"]
        and not rendered.rewrites_history
    )


def test_detects_history_rewrites_and_masks_final_output():
    def strip_earlier_asides(turns):
        return (
            "".join(f"<{text.rpartition(') ')[2]}>" for _, text in turns[:-1])
            + f"<{turns[-1].text}>"
        )

    def keep_last_two_turns(turns):
        return "|".join(text for _, text in turns[-2:])

    stripped, windowed = (
        chat.locate_turns(DIALOGUE, template)
        for template in (strip_earlier_asides, keep_last_two_turns)
    )
    assert stripped.rewrites_history and get_span_texts(stripped) == [
        "ok",
        "ok",
        "",
        "(so) assistant",
    ]
    assert windowed.rewrites_history and get_span_texts(windowed) == [
        "",
        "",
        "",
        "(so) assistant",
    ]


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = generate_text(1, 50_000)
    ordered_rows = [
        (1, 0, None, "a"),
        (1, 1, "assistant", None),
        *[(1, 2, "assistant", "🙂</s>")] * 2,
    ]
    ordered_rows += [
        (1, 2, "user", "b"),
        (1, None, "assistant", long_text),
        (None, 0, "user", "c"),
    ]
    formatted_df = chat.format_conversations(
        with_colliding_columns(spark.createDataFrame(ordered_rows[::-1], SCHEMA))
    )
    rows_by_id = {
        row.conv_id: row
        for row in digests.compute_conversation_digests(formatted_df).collect()
    }
    turns_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, _, role, text in ordered_rows[:-1]
    )
    loss_text = "🙂</s>" * 2 + long_text
    assert rows_by_id[1][1:5] == (
        6,
        sha256(turns_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert set(rows_by_id) == {1, None} and (
        rows_by_id[None].n_turns,
        rows_by_id[None].loss_chars,
    ) == (1, 0)


def test_large_conversation_is_split_across_tasks_without_changing_output(spark):
    turns = [Turn(("user", "assistant")[i % 2], f"turn {i}") for i in range(401)]
    rows = [
        (conv_id, i * 3, *turn) for conv_id in (5, None) for i, turn in enumerate(turns)
    ]
    with support.settings(spark, support.FORCE_SHUFFLE_CONF):
        parts_df = chat.format_conversations(
            spark.createDataFrame([*rows, (6, 0, "user", "hi")], SCHEMA), part_turns=10
        )
        assert support.largest_task_share(parts_df) < 0.3
        parts = parts_df.orderBy("part").collect()
    for conv_id in (5, None):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        loss_texts = [
            part.formatted[turn.text_start : turn.text_end]
            for part in conv_parts
            for turn in part.turns
            if turn.loss
        ]
        assert "".join(part.formatted for part in conv_parts) == chat_template.render(
            turns
        )
        assert loss_texts == [turn.text for turn in turns[1::2]]
    assert len(parts) == 2 * 41 + 1


def test_digests_format_each_conversation_once_and_reshuffle_only_long_ones(spark):
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id in (1, 4, 5, 23)
        for turn in range(conv_id)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    unsplit_df, split_df = (
        digests.compute_conversation_digests(
            chat.format_conversations(turns_df, part_turns=size)
        )
        for size in (128, 4)
    )
    assert (
        support.plan_of(unsplit_df).count("Exchange") == 1
        and support.plan_of(split_df).count("MapInArrow") == 3
    )
    assert [row[:2] for row in sorted(unsplit_df.collect())] == [
        (1, 1),
        (4, 4),
        (5, 5),
        (23, 23),
    ]
    support.assert_same_rows(split_df, unsplit_df)


def test_empty_input_returns_no_conversations(spark):
    assert (
        digests.compute_conversation_digests(
            chat.format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
