"""Format chosen/rejected conversation pairs as preference training examples.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on each side are
rendered as that side's completion, with a character-level loss mask. Uses only Spark built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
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

TURNS_PER_PART = 4_096

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns (ChatML by default). The loss covers the text and `end_of_turn` of trained roles."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, messages: Column) -> Column:
        """Render an array of (role, text) structs as a single string."""
        separator = lit(self.between_turns)
        turns = transform(
            messages, lambda turn: concat(self._head(turn), self._body(turn), separator)
        )
        return array_join(turns, "")

    def mask(self, messages: Column) -> Column:
        """Return the loss mask of the rendered text as [start, end) spans of zero-based code point offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.position + length(self._head(turn))
            end = start + length(self._body(turn))
            with_span = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), with_span).otherwise(
                acc.spans
            )
            return struct(
                (end + len(self.between_turns)).alias("position"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            messages,
            struct(lit(0).alias("position"), empty_spans.alias("spans")),
            accumulate_spans,
        ).spans

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.end_of_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Match two DataFrames of (`conv_id`, `turn`, `role`, `text`) on `conv_id` and format each conversation pair.

    Returns `conv_id`, `part`, `prompt` and `prompt_turns`; `chosen`, `chosen_turns` and `chosen_mask`; the same three
    for `rejected`; and `trainable`, which is true when both loss masks are non-empty. Turns are compared in order, by
    role and text. A typical pair produces one row, part 0. To bound row size, a new part starts every
    `turns_per_part` turn numbers; concatenate the parts in order to recover the full texts.

    Null text is treated as empty, a null role becomes `unknown`, and null turn numbers sort first. Ties on turn
    number are broken by role and text, and identical rows are deduplicated. If the conversations are equal, or one is
    missing or is a prefix of the other, a completion is empty and the pair is not trainable. Text is never truncated.
    Rows with a null `conv_id` are dropped, extra columns are ignored, and empty input produces empty output.
    """
    turns = _turns(chosen, "chosen", turns_per_part).unionByName(
        _turns(rejected, "rejected", turns_per_part), allowMissingColumns=True
    )
    parts = turns.groupBy("conv_id", "part").agg(
        *(_collect_ordered_turns(side).alias(side) for side in _SIDES)
    )

    turn_matches = zip_with(*_SIDES, lambda a, b: a.eqNullSafe(b))
    parts = parts.withColumn(
        "shared",
        (array_position(array_append(turn_matches, False), False) - 1).cast("int"),
    )
    first_divergence = (
        parts.where(col("chosen") != col("rejected"))
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    parts = parts.join(first_divergence, "conv_id", "left")

    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    split_parts = parts.select(
        "conv_id",
        "part",
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *(F.slice(side, prefix_length + 1, size(side)).alias(side) for side in _SIDES),
    )
    columns = {}
    for name in ("prompt", *_SIDES):
        columns |= {name: template.render(col(name)), f"{name}_turns": size(name)}
        if name in _SIDES:
            columns[f"{name}_mask"] = template.mask(col(name))
    formatted = split_parts.select(
        "conv_id", "part", *(column.alias(name) for name, column in columns.items())
    )
    return formatted.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _turns(conversations: DataFrame, side: str, turns_per_part: int) -> DataFrame:
    turn = col("turn").cast("long")
    message = struct(
        turn.alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    part = call_function("div", greatest(turn, lit(0)), lit(turns_per_part))
    return conversations.where(col("conv_id").isNotNull()).select(
        "conv_id", part.alias("part"), message.alias(side)
    )


def _collect_ordered_turns(side: str) -> Column:
    return transform(
        sort_array(collect_set(side)), lambda message: message.dropFields("turn")
    )
