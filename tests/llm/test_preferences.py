"""Tests for preference pair formatting. All conversations are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from lendtally.llm.preferences import (
    ChatTemplate,
    format_preference_turns,
    format_preferences,
)
from tests.compare import get_physical_plan, collect_rows

COMPACT_TEMPLATE = ChatTemplate(
    turn_start="<", role_end=":", turn_end=">", separator=" ", trained_roles=("a",)
)


@pytest.fixture
def turns_of(spark):
    return lambda turns: spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def extract_masked_text(pair, side: str) -> list[str]:
    return [pair[side][start:end] for start, end in pair[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_mask_covers_only_responses(turns_of):
    prefix_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    suffix_turns = [(1, 4, "user", "Sure? 🙂"), (1, 5, "assistant", "Yes")]
    chosen_df, rejected_df = (
        turns_of([*suffix_turns, (1, 3, "assistant", response), *prefix_turns])
        for response in ("4", "5")
    )
    pairs_df = format_preferences(chosen_df, rejected_df)
    (pair,) = pairs_df.collect()
    assert pair.prompt_turns == 3
    assert pair.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert pair.rejected.startswith(
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?"
    )
    assert extract_masked_text(pair, "chosen") == ["4<|im_end|>", "Yes<|im_end|>"]
    assert extract_masked_text(pair, "rejected") == ["5<|im_end|>", "Yes<|im_end|>"]
    assert not any(
        operator in get_physical_plan(pairs_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("turns_per_part", [1, 4, 100])
def test_splits_long_conversations_into_parts_losslessly(turns_of, turns_per_part):
    divergence_turns = {0: 0, 1: 4, 2: 6, None: 11}
    chosen = [
        (conv_id, turn, "ua"[turn % 2], f"t{turn}")
        for conv_id in divergence_turns
        for turn in range(11)
    ]
    rejected = [
        (conv_id, 10 * turn, role, "x" if turn == divergence_turns[conv_id] else text)
        for conv_id, turn, role, text in chosen
    ]
    formatted_df = format_preferences(
        turns_of([*chosen, *chosen[:3], (9, 0, "u", "short")]),
        turns_of(rejected),
        template=COMPACT_TEMPLATE,
        turns_per_part=turns_per_part,
    )
    rows = sorted(formatted_df.collect(), key=lambda row: row.part)
    assert [row.chosen for row in rows if row.conv_id == 9] == ["<u:short> "]
    for conv_id, divergence_turn in divergence_turns.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        assert len(parts) == -(-11 // turns_per_part)
        for side, source_rows in (("chosen", chosen), ("rejected", rejected)):
            turns = [
                (role, text)
                for row_conv_id, _, role, text in source_rows
                if row_conv_id == conv_id
            ]
            rendered = [f"<{role}:{text}> " for role, text in turns]
            assert "".join(part.prompt for part in parts) == "".join(
                rendered[:divergence_turn]
            )
            assert "".join(part[side] for part in parts) == "".join(
                rendered[divergence_turn:]
            )
            responses = [
                f"{text}>" for role, text in turns[divergence_turn:] if role == "a"
            ]
            assert [
                span for part in parts for span in extract_masked_text(part, side)
            ] == responses


def test_formats_prepartitioned_table_without_extra_shuffle(spark):
    response_by_side = {
        "chosen": "yes",
        "rejected": "no",
        "draft": "maybe",
        None: "unsure",
    }
    turns = [
        (1, side, *turn)
        for side, response in response_by_side.items()
        for turn in ((0, "u", "q"), (1, "a", response))
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, side string, turn long, role string, text string"
    )
    pairs_df = format_preference_turns(
        turns_df.repartition(3, "conv_id"), template=COMPACT_TEMPLATE
    )
    assert get_physical_plan(pairs_df).count("hashpartitioning") == 1
    assert collect_rows(pairs_df, "prompt", "chosen", "rejected") == [
        ("<u:q> ", "<a:yes> ", "<a:no> ")
    ]


def test_handles_edge_case_rows(turns_of):
    long_text = "y" * 1_000_000
    chosen = [
        (1, 0, "u", "q"),
        (1, 0, "u", "q"),
        (2, 0, "a", long_text),
        (3, 1, None, None),
        (3, None, "u", "q"),
    ]
    chosen += [(4, 0, "u", "b"), (4, 0, "u", "a"), (5, 0, "u", "q")]
    rejected = [
        (1, 7, "u", "q"),
        (3, 0, "u", "q"),
        (4, 0, "u", "a"),
        (4, 1, "a", "c"),
        (5, 0, "a", "q"),
    ]
    extra_columns = {
        name: lit("extra")
        for name in ("pair", "side", "part", "chosen", "prompt", "size", "a.b")
    }
    pairs_df = format_preferences(
        turns_of(chosen).withColumns(extra_columns),
        turns_of(rejected),
        template=COMPACT_TEMPLATE,
    )
    assert collect_rows(pairs_df, "conv_id", "prompt", "chosen", "rejected") == [
        (1, "<u:q> ", "", ""),
        (2, "", f"<a:{long_text}> ", ""),
        (3, "<u:q> ", "<unknown:> ", ""),
        (4, "<u:a> ", "<u:b> ", "<a:c> "),
        (5, "", "<u:q> ", "<a:q> "),
    ]
    assert format_preferences(turns_of([]), turns_of([])).collect() == []
