"""Tests that only maximal conversations are rendered. All turns are synthetic test data."""

import random

from flightlab.llm import queries
from flightlab.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import generate_text, make_df
from tests.support import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", "]", ";")


def render_chatml(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_maximal_conversations(
    conversations: dict[int, list],
) -> list[tuple[int, str]]:
    return sorted(
        (conv_id, render_chatml(turns))
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    )


def test_removes_prefixes_and_duplicates_but_keeps_branches(spread_out):
    rng = random.Random(1)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "ho")]
    conversations = {n: rng.choices(choices, k=rng.randint(1, 6)) for n in range(200)}
    rows = [
        (n, n + 3 * k, *turn)
        for n, turns in conversations.items()
        for k, turn in enumerate(turns)
    ]
    result_df = format_conversations(
        make_df(spread_out, rng.sample(rows, len(rows)), SCHEMA)
    )
    assert collect_sorted_rows(
        result_df, "conv_id", "text"
    ) == reference_maximal_conversations(conversations)


def test_loss_spans_cover_assistant_replies_regardless_of_content(spark):
    turns = [
        ("user", "👩 [assistant]é;"),
        ("assistant", "ja ;"),
        ("user", ""),
        ("assistant", generate_text(1, 40_000)),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    (result,) = format_conversations(
        make_df(spark, rows, SCHEMA), SHORT_TEMPLATE
    ).collect()
    replies = [result.text[start:end] for start, end in result.loss_spans]
    assert replies == ["ja ;;", f"{turns[3][1]};"]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "who"),
        (1, 1, "user", None),
        (1, 1, "assistant", "tie"),
    ]
    result_df = format_conversations(
        make_df(spark, [*rows * 2, (None, 0, "user", "lost")], SCHEMA), SHORT_TEMPLATE
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, 4, "[unknown]who;[assistant]tie;[user];[user]last;", [(24, 28)])
    ]
    assert format_conversations(make_df(spark, [], SCHEMA)).isEmpty()


def test_splits_long_conversation_into_parts(spread_out):
    turns = [("user", str(n)) for n in range(250)]
    rows = [
        (conv_id, n, *turns[n])
        for conv_id, n_turns in ((1, 249), (2, 250))
        for n in range(n_turns)
    ]
    actual = collect_sorted_rows(
        format_conversations(make_df(spread_out, rows, SCHEMA), turns_per_part=100)
    )
    assert [row[:3] for row in actual] == [(2, 0, 100), (2, 1, 100), (2, 2, 50)]
    assert "".join(row[3] for row in actual) == render_chatml(turns)


def test_query_renders_every_maximal_conversation(spark, small_dir):
    conversations = {}
    for conv_id, _, role, text in collect_sorted_rows(
        queries.read_table(spark, small_dir, "conversations")
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    result_df = queries.formatted_conversations(spark, small_dir)
    assert collect_sorted_rows(
        result_df, "conv_id", "text"
    ) == reference_maximal_conversations(conversations)
