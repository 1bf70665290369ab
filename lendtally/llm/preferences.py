"""Formatting of chosen/rejected conversation pairs for preference training, using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lendtally.functions.frames import broadcast_if_small, union_all
from lendtally.functions.running import with_running_aggregates
from lendtally.llm.columns import quoted_col
from lendtally.sources.scratch import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))

    def render(self, turns: Column) -> Column:
        suffix = lit(self.turn_end + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self.header(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: the spans of the rendered ``turns`` covering a trained role's text and ``turn_end``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + length(self.header(turn))
            end = start + length(turn["text"]) + len(self.turn_end)
            with_span = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), with_span).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("offset"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("offset"),
            array().cast("array<struct<start:int,end:int>>").alias("spans"),
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
    id_column: str = "conv_id",
) -> DataFrame:
    """Run ``format_preference_turns`` on one table per side, each with the id, ``turn``, ``role`` and ``text``."""
    turns = union_all(
        df.select(
            quoted_col(id_column), lit(side).alias("side"), "turn", "role", "text"
        )
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    )
    return format_preference_turns(
        turns, template=template, turns_per_part=turns_per_part, id_column=id_column
    )


def format_preference_turns(
    conversations: DataFrame,
    *,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
    id_column: str = "conv_id",
) -> DataFrame:
    """Render each pair of conversations with the same id as a shared prompt and two completions.

    The input has the id, ``side``, ``turn``, ``role`` and ``text``; no other column is read. Rows whose side is
    null or anything other than ``chosen`` or ``rejected`` are ignored. If the input is partitioned or bucketed by
    the id, pairs are formatted without a shuffle.

    The result has the id, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and
    ``rejected_mask``. The prompt is the longest common prefix of turns, compared by role and text. A mask lists the
    character spans of its completion that contribute to the loss, from ``start`` (zero-based) to ``end`` (exclusive).

    Each pair produces one row with part 0, unless a side has more than ``turns_per_part`` turns. Such a pair is split
    into parts that are built in parallel; concatenating them in order gives the full texts. Nothing is truncated.

    Identical conversations have empty completions. If one side is missing, the prompt and that side are empty.
    Duplicate rows count once. Turns are ordered by turn number, nulls first, with ties broken by role and text.
    A null role becomes ``unknown``, a null text becomes empty, and null ids form a single pair. Empty input
    produces empty output.
    """
    turns = _prepare_turns(conversations, id_column)
    pair_sizes = turns.groupBy("pair").agg(
        greatest(*(count_if(col("side") == side) for side in SIDES)).alias("size")
    )
    long_pairs = materialize(
        pair_sizes.filter(col("size") > turns_per_part).select("pair")
    )
    default_part = lit(0).alias("part")
    if long_pairs.isEmpty():
        parts = _collect_turns(turns.select("*", default_part))
    else:
        long_pairs = broadcast_if_small(long_pairs)
        short_pairs = _collect_turns(
            turns.join(long_pairs, "pair", "left_anti").select("*", default_part)
        )
        parts = short_pairs.unionByName(
            _collect_turns_in_parts(
                turns.join(long_pairs, "pair", "left_semi"), turns_per_part
            )
        )

    num_prompt_turns = col("prompt_turns")
    completions = []
    for side in SIDES:
        completion_turns = F.slice(side, num_prompt_turns + 1, size(side))
        completions += [
            template.render(completion_turns).alias(side),
            template.mask(completion_turns).alias(f"{side}_mask"),
        ]
    prompt = template.render(F.slice("chosen", 1, num_prompt_turns))
    return parts.select(
        col("id").alias(id_column),
        "part",
        num_prompt_turns,
        prompt.alias("prompt"),
        *completions,
    )


def _prepare_turns(conversations: DataFrame, id_column: str) -> DataFrame:
    """Normalize turns and add ``pair``, a null-safe struct join key. The plain ``id`` preserves input partitioning."""
    return conversations.filter(col("side").isin(*SIDES)).select(
        quoted_col(id_column).alias("id"),
        struct(quoted_col(id_column).alias("id")).alias("pair"),
        "side",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Return one row per pair and part, with each side's sorted turns and the length of their common prefix."""

    def collect_sorted_turns(side: str) -> Column:
        side_turns = collect_set(
            when(col("side") == side, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(side_turns), lambda turn: turn.dropFields("turn")
        ).alias(side)

    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    parts = turns.groupBy("id", "pair", "part").agg(*map(collect_sorted_turns, SIDES))
    return parts.withColumn(
        "prompt_turns", array_position(turn_matches, False).cast("int") - 1
    )


def _collect_turns_in_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split both sides at the same turn positions. Parts after the first divergent one have no prompt turns."""
    numbered = with_running_aggregates(
        turns.distinct(),
        ["pair", "side"],
        ["turn", "role", "text"],
        sums={"place": lit(1)},
    )
    parts = materialize(
        _collect_turns(
            numbered.withColumn("part", expr(f"int((place - 1) div {turns_per_part})"))
        )
    )
    divergent_parts = parts.filter(col("prompt_turns") < greatest(*map(size, SIDES)))
    first_divergence = broadcast_if_small(
        divergent_parts.groupBy("pair").agg(F.min("part").alias("fork"))
    )
    num_prompt_turns = when(col("part") > col("fork"), 0).otherwise(col("prompt_turns"))
    return (
        parts.join(first_divergence, "pair", "left")
        .withColumn("prompt_turns", num_prompt_turns)
        .drop("fork")
    )
