"""Format chosen and rejected conversations for preference training, using only built-in DataFrame functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from meterhouse.operators.joins import join_lookup
from meterhouse.session import materialize_as_table


class ChatTemplate(NamedTuple):
    """Delimiters around a message's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    key: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two DataFrames of messages (``key``, ``turn``, ``role``, ``text``).

    The longest common prefix of turns, compared by turn number, role and text, is rendered once as ``prompt``. The
    remaining turns are rendered as ``chosen`` and ``rejected``. Each completion has a loss mask of half-open code
    point spans covering the trained role's texts and their end-of-turn markers. Loss applies only to these spans.
    A pair is ``usable`` if both completions have such a span. Identical or one-sided pairs are returned as unusable.

    Each row covers ``turns_per_row`` turn numbers, so no task collects an unbounded conversation. Longer pairs are
    split into rows numbered by ``segment``. Their texts concatenate in order, and mask offsets are segment-relative.

    A null turn defaults to 0, a null role to ``unknown`` and a null text to empty. Null keys match each other.
    Identical messages are deduplicated; others in the same turn are sorted by role and text. Other columns are ignored.
    """
    if turns_per_row < 1:
        raise ValueError("A row must cover at least one turn.")
    messages = _normalize_messages(chosen, key, "chosen").union(
        _normalize_messages(rejected, key, "rejected")
    )
    with_divergence = join_lookup(
        messages,
        materialize_as_table(_find_divergence_turns(messages, template)),
        ["pair"],
        nulls_match=True,
    )
    is_prompt = col("fork").isNull() | (col("turn") < col("fork"))
    segmented = with_divergence.filter(
        ~is_prompt | (col("side") == "chosen")
    ).withColumns(
        {
            "part": when(is_prompt, "prompt").otherwise(col("side")),
            "segment": expr(f"turn DIV {turns_per_row}"),
        }
    )

    def collect_messages(part: str) -> Column:
        return array_sort(
            collect_set(when(col("part") == part, struct("turn", "role", "text")))
        ).alias(part)

    sides = ("chosen", "rejected")
    pairs = segmented.groupBy("pair", "segment", "usable").agg(
        *map(collect_messages, ("prompt", *sides))
    )
    return pairs.select(
        col("pair").alias(key),
        "segment",
        size("prompt").alias("prompt_messages"),
        *(
            _render_messages(col(part), template).alias(part)
            for part in ("prompt", *sides)
        ),
        *(_loss_spans(pairs[side], template).alias(f"{side}_mask") for side in sides),
        "usable",
    )


def _normalize_messages(messages: DataFrame, key: str, side: str) -> DataFrame:
    return messages.select(
        col(key).alias("pair"),
        zeroifnull(col("turn").cast("bigint")).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(side).alias("side"),
    )


def _find_divergence_turns(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each pair's ``fork`` (the first turn with a message on only one side) and ``usable`` flag.

    Groups by text hash to avoid shuffling the full texts.
    """
    sides = ("chosen", "rejected")
    by_message = messages.groupBy("pair", "turn", "role", unhex(sha2("text", 256)))
    side_flags = by_message.agg(
        *(bool_or(col("side") == side).alias(side) for side in sides)
    )
    divergence_turn = F.min(when(col("chosen") != col("rejected"), col("turn")))
    is_trained_role = col("role") == template.trained_role
    has_chosen_response, has_rejected_response = (
        F.max(when(col(side) & is_trained_role, col("turn"))) >= divergence_turn
        for side in sides
    )
    is_usable = coalesce(has_chosen_response & has_rejected_response, lit(False))
    return side_flags.groupBy("pair").agg(
        divergence_turn.alias("fork"), is_usable.alias("usable")
    )


def _render_role_header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), message["role"], lit(template.after_role))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.end_of_turn + template.separator)
    turns = transform(
        messages,
        lambda message: concat(
            _render_role_header(message, template), message["text"], suffix
        ),
    )
    return array_join(turns, "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute loss spans from string lengths, so template delimiters inside a message cannot shift them."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_role_header(message, template))
        end = start + length(message["text"]) + len(template.end_of_turn)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            message["role"] == template.trained_role, extended_spans
        ).otherwise(acc["spans"])
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial_value = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start int, end int>>))"
    )
    return aggregate(
        messages, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )
