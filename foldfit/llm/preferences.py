"""Convert chosen and rejected conversations into a shared prompt and two masked completions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foldfit.llm.expressions import SPANS_TYPE, null_to_empty, span
from foldfit.llm.joins import KEY_BYTES, SMALL_BYTES
from foldfit.operators.lookup import broadcast_if_small
from foldfit.sources.folders import materialize, scratch_tables

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Format a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(self._header(turn), self._body(turn), lit(self.separator))

        return array_join(transform(turns, render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of ``trained_role`` texts and closing markers in the rendered turns."""

        def make_state(length: Column, spans: Column) -> Column:
            return struct(length.alias("length"), spans.cast(SPANS_TYPE).alias("spans"))

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            extended = array_append(acc["spans"], span(start, end))
            spans = when(turn["role"] == self.trained_role, extended).otherwise(
                acc["spans"]
            )
            return make_state(end + len(self.separator), spans)

        return aggregate(turns, make_state(lit(0), array()), add_turn)["spans"]

    def has_marker(self, turns: Column) -> Column:
        """Check whether any role or text contains a template marker, which could inject a turn."""
        markers = array(
            *(lit(marker) for marker in (self.opening, self.closing) if marker)
        )
        contents = concat(turns["role"], turns["text"])
        return exists(
            contents, lambda text: exists(markers, lambda marker: text.contains(marker))
        )

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 1024
) -> DataFrame:
    """Format preference pairs from a DataFrame with one row per conversation turn.

    Each turn has the pair's ``conv_id``, a ``side`` ("chosen" or "rejected"), a zero-based ``turn``
    number, a ``role`` and a ``text``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``
    and counted in ``n_prompt_turns``. The rest of each side becomes ``chosen`` and ``rejected``, so
    that prompt plus completion is the whole conversation. ``chosen_mask`` and ``rejected_mask`` are
    the completion spans to train on, in code points; everything else is masked. ``trainable`` is
    true if both sides have such a span and no text contains a template marker.

    Each pair produces one row with ``segment`` 0. Pairs longer than ``segment_turns`` turns
    continue in additional rows, whose strings should be concatenated, so no conversation has to fit
    in a single task. ``trainable`` is computed over the whole pair and is the same in all its rows.

    A missing side is treated as empty, and identical sides produce two empty completions. Texts are
    never truncated. A null text is rendered as empty, and a null role as "unknown". Rows are
    deduplicated. Turns with a null number sort first, and ties are broken by role and text. Turns
    with a null ``conv_id`` or an unknown side belong to no conversation and are dropped.
    """
    turns = _assign_segments(turns, segment_turns)
    with scratch_tables(turns.sparkSession) as store:
        divergence_points = broadcast_if_small(
            store(_find_divergence_points(turns)), KEY_BYTES, SMALL_BYTES
        )
        long_pairs = materialize(
            _flag_trainable_pairs(turns, divergence_points, template)
        )
    long_pairs = broadcast_if_small(long_pairs, KEY_BYTES, SMALL_BYTES)
    rendered = _render_segments(
        _collect_sides(turns).join(long_pairs, "conv_id", "left"), template
    )
    both_have_spans = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return rendered.select(
        "conv_id",
        "segment",
        "n_prompt_turns",
        "prompt",
        *_SIDES,
        *(f"{side}_mask" for side in _SIDES),
        coalesce("trainable", both_have_spans & ~col("has_marker")).alias("trainable"),
    )


def _flag_trainable_pairs(
    turns: DataFrame, divergence_points: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return each pair's divergence point with a ``trainable`` flag computed over all segments."""
    segments = _collect_sides(
        turns.join(divergence_points, "conv_id", "left_semi")
    ).join(divergence_points, "conv_id")
    chosen_has_spans, rejected_has_spans = (
        bool_or(size(f"{side}_mask") > 0) for side in _SIDES
    )
    trainable = (chosen_has_spans & rejected_has_spans & ~bool_or("has_marker")).alias(
        "trainable"
    )
    return (
        _render_segments(segments, template).groupBy("conv_id", "fork").agg(trainable)
    )


def _render_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each segment's prompt and completions, and add loss masks and ``has_marker``."""
    n_shared = when(col("segment") > col("fork"), 0).otherwise(
        _common_prefix_length(*_SIDES)
    )
    with_prompt_length = segments.withColumn("n_prompt_turns", n_shared)

    n_shared = col("n_prompt_turns")
    completions = {side: F.slice(side, n_shared + 1, size(side)) for side in _SIDES}
    return with_prompt_length.select(
        *with_prompt_length.drop(*_SIDES).columns,
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.loss_spans(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        template.has_marker(concat(*_SIDES)).alias("has_marker"),
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    number = col("turn").cast("long")
    role = coalesce("role", lit("unknown"))
    turn = struct(
        number.alias("number"), role.alias("role"), null_to_empty("text").alias("text")
    )
    segment = floor(coalesce(number, lit(0)) / segment_turns)
    valid_turns = turns.where(col("conv_id").isNotNull() & col("side").isin(*_SIDES))
    return valid_turns.select(
        "conv_id", segment.alias("segment"), "side", turn.alias("turn")
    )


def _collect_sides(turns: DataFrame) -> DataFrame:
    """Collect each segment's turns into one sorted array per side.

    A turn that appears on both sides within a task is shuffled only once.
    """
    digests = [when(col("side") == side, xxhash64("turn")) for side in _SIDES]
    collected = turns.groupBy("conv_id", "segment").agg(
        sort_array(collect_set("turn")).alias("turns"),
        *(collect_set(digest).alias(side) for digest, side in zip(digests, _SIDES)),
    )

    def filter_turns(side: str) -> Column:
        return F.filter(
            "turns", lambda turn: array_contains(side, xxhash64(turn))
        ).alias(side)

    return collected.select("conv_id", "segment", *map(filter_turns, _SIDES))


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """For each multi-segment pair, return the first segment where the sides differ, or null."""
    is_chosen = col("side") == "chosen"
    is_one_sided = (F.min(is_chosen) == F.max(is_chosen)).alias("alone")
    distinct_turns = turns.groupBy("conv_id", "segment", xxhash64("turn")).agg(
        is_one_sided
    )
    divergence_point = F.min(when(col("alone"), col("segment"))).alias("fork")
    is_long = (F.min("segment") < F.max("segment")).alias("is_long")
    return (
        distinct_turns.groupBy("conv_id")
        .agg(divergence_point, is_long)
        .where("is_long")
        .drop("is_long")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    def is_same_turn(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    matches = array_append(zip_with(left_col, right_col, is_same_turn), False)
    return (array_position(matches, False) - 1).cast("int")
