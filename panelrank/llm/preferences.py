"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is the prompt, which is rendered and tokenized once. The remaining turns on
each side form its completion, with a loss mask marking the tokens to train on.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    lit,
    nullif,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from panelrank.llm import tokenization
from panelrank.llm.arrays import (
    Ragged,
    iter_chunk_bounds,
    to_list_array,
    lengths_to_offsets,
)
from panelrank.llm.execution import Batches, map_batches, materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
SCHEMA = (
    "pair_id long, part long, prompt_turns int, usable boolean, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    The loss mask covers the text and closing marker of ``learned_role`` turns. Each output row spans at most
    ``part_turns`` turn numbers.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned_role: str = "assistant"
    part_turns: int = 1024

    def __post_init__(self):
        if min(len(self.opening), len(self.closing)) < 2 or self.part_turns < 1:
            raise ValueError(
                "Markers need at least two characters, and a part at least one turn."
            )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: tokenization.Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build tokenized preference pairs from two DataFrames of ``(pair_id, turn, role, text)``.

    ``prompt`` is the rendered longest common prefix of turns, compared by number, role and text, and ``prompt_turns``
    is its length in turns. ``chosen`` and ``rejected`` are the rendered remainders. All three have an ``_ids`` column,
    and each completion has a ``_mask`` that is true for tokens to train on. A pair is ``usable`` if both completions
    contain such tokens.

    Pairs are split into one row per ``part_turns`` turn numbers, so no conversation has to fit in a single task.
    Concatenate the rows in ``part`` order to reconstruct a pair. Most pairs only have part 0.

    Identical conversations produce only a prompt, and a missing side is treated as an empty conversation; neither
    case is usable. Null text becomes empty, a null role becomes ``unknown``, and a null turn number sorts before turn
    0. Duplicate rows are dropped, and distinct turns with the same number are ordered by role and text. Markers inside
    a role or text are escaped with a space after their first character to prevent turn injection. Rows with a null
    ``pair_id`` and extra columns are ignored.
    """
    turns = _select_turns(chosen, "chosen").unionByName(
        _select_turns(rejected, "rejected")
    )
    part = floor(coalesce("message.turn", lit(0)) / template.part_turns).alias("part")
    turn_lists = [
        sort_array(collect_set(when(col("side") == side, col("message")))).alias(side)
        for side in SIDES
    ]
    first_mismatch = array_position(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    parts = (
        turns.groupBy("pair_id", part)
        .agg(*turn_lists)
        .withColumn("fork", nullif(first_mismatch, lit(0)) - 1)
    )
    parts = materialize(
        parts.withColumns(
            {f"{side}_last": _last_learned_index(side, template) for side in SIDES}
        )
    )

    divergence = F.min(_conversation_index("fork"))
    usable = coalesce(
        (F.max(_conversation_index("chosen_last")) >= divergence)
        & (F.max(_conversation_index("rejected_last")) >= divergence),
        lit(False),
    )
    pairs = materialize(
        parts.groupBy("pair_id").agg(
            divergence["part"].alias("fork_part"), usable.alias("usable")
        )
    )

    prompt_turns = (
        when(col("part") > col("fork_part"), 0)
        .otherwise(coalesce("fork", size("chosen")))
        .cast("int")
    )
    rendered = parts.join(pairs, "pair_id").select(
        "pair_id",
        "part",
        prompt_turns.alias("prompt_turns"),
        "usable",
        _render_segments(F.slice("chosen", 1, prompt_turns), template).alias("prompt"),
        *(
            _render_segments(
                F.slice(side, prompt_turns + 1, size(side)), template
            ).alias(side)
            for side in SIDES
        ),
    )
    return map_batches(rendered, _tokenize_batches, SCHEMA, vocabulary)


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    message = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    valid_df = df.filter(col("pair_id").isNotNull())
    return valid_df.select(
        col("pair_id").cast("long"), lit(side).alias("side"), message.alias("message")
    )


def _last_learned_index(side: str, template: ChatTemplate) -> Column:
    return array_max(
        transform(
            side, lambda turn, index: when(turn["role"] == template.learned_role, index)
        )
    )


def _conversation_index(index_col: str) -> Column:
    """Convert an index within a part to a sortable position in the full conversation, preserving nulls."""
    return when(
        col(index_col).isNotNull(),
        struct("part", col(index_col).cast("long").alias("index")),
    )


def _render_segments(turns: Column, template: ChatTemplate) -> Column:
    """Render turns as ``(text, learned)`` segments, tokenized separately so no token crosses a mask boundary."""

    def escape_markers(text: Column) -> Column:
        for marker in (template.opening, template.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def make_segment(in_loss: Column, *texts: Column) -> Column:
        return struct(concat(*texts).alias("text"), in_loss.alias("learned"))

    def render_turn(turn: Column) -> Column:
        return array(
            make_segment(
                lit(False),
                lit(template.opening),
                escape_markers(turn["role"]),
                lit("\n"),
            ),
            make_segment(
                turn["role"] == template.learned_role,
                escape_markers(turn["text"]),
                lit(template.closing),
            ),
            make_segment(lit(False), lit("\n")),
        )

    return flatten(transform(turns, render_turn))


def _tokenize_batches(batches: Batches, vocabulary: tokenization.Vocabulary) -> Batches:
    sections = ("prompt", *SIDES)
    for batch in batches:
        texts = {name: _concat_segments(batch[name]) for name in sections}
        sizes = sum(pc.binary_length(text).to_numpy() for text in texts.values())
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(sizes), tokenization.CHUNK_BYTES
        ):
            columns = {
                name: batch[name][start:end]
                for name in batch.schema.names
                if name not in sections
            }
            for name in sections:
                segments = batch[name][start:end]
                segment_mask = Ragged.of_lists(segments, "learned")
                ids = vocabulary.encode(
                    Ragged.of_bytes(segments.flatten().field("text"))
                )
                offsets = ids.offsets[segment_mask.offsets]
                columns |= {
                    name: texts[name][start:end],
                    f"{name}_ids": Ragged(ids.values, offsets).to_lists(),
                }
                if name in SIDES:
                    columns[f"{name}_mask"] = Ragged(
                        np.repeat(segment_mask.values, ids.lengths), offsets
                    ).to_lists()
            yield pa.record_batch(columns)


def _concat_segments(segments: pa.ListArray) -> pa.Array:
    texts = segments.flatten().field("text").cast(pa.string())
    return pc.binary_join(
        to_list_array(texts, Ragged.of_lists(segments, "learned").offsets), ""
    )
