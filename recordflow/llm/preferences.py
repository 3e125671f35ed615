"""Formatting chosen and rejected conversations for preference training, with built-in functions only.

The turns on which both agree are rendered once, as the prompt. What follows on each side is its
completion, with a mask that tells the trainer which characters the assistant wrote.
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
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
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

from recordflow.operators.ordered import KeyedOrder, place
from recordflow.operators.skew import salted_join
from recordflow.sources.workspace import materialize, materialize_with_count

# A row of the result holds at most so many turns of a side, so that no conversation is gathered whole in one task.
TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, by default those of ChatML, and the role whose turns are trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        footer = lit(self.end_of_turn + self.between_turns)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn["text"], footer)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """The code point spans of ``render(turns)`` that hold a trained turn's text and end marker."""

        def add_turn(state: Column, turn: Column) -> Column:
            start = state["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.end_of_turn)
            grown = array_append(
                state["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, grown).otherwise(
                state["spans"]
            )
            return struct(
                (end + len(self.between_turns)).alias("length"), spans.alias("spans")
            )

        nothing = expr(
            "CAST(struct(0, array()) AS struct<length: int, spans: array<struct<start: int, end: int>>>)"
        )
        return aggregate(turns, nothing, add_turn, lambda state: state["spans"])


def _union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every turn with its side and with ``pair``, a key in which null ids are equal."""
    turn = expr(
        "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS turn"
    )
    chosen, rejected = (
        turns.select(struct("conv_id").alias("pair"), lit(side).alias("side"), turn)
        for side, turns in zip(_SIDES, (chosen, rejected), strict=True)
    )
    return chosen.union(rejected)


def _common_turn_count() -> Column:
    """The length of the longest common prefix of both sides' arrays of turns."""
    is_same = zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    return (array_position(array_append(is_same, False), False) - 1).cast("int")


def _split_prompt_and_completions(
    shared: Column, template: ChatTemplate
) -> dict[str, Column]:
    """The first ``shared`` turns as the prompt, and the rest of each side as its completion and mask."""
    columns = {
        "n_prompt_turns": shared,
        "prompt": template.render(F.slice("chosen", 1, shared)),
    }
    for side in _SIDES:
        completion = F.slice(side, shared + 1, size(side))
        columns |= {
            side: template.render(completion),
            f"{side}_mask": template.mask(completion),
        }
    return columns


def _build_paired_parts(turns: DataFrame) -> DataFrame:
    """Per pair and part, both sides' turns in order, and on how many they ``agree`` from its start."""
    sides = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in _SIDES
    )
    return (
        turns.groupBy("pair", "part")
        .agg(*sides)
        .withColumn("agree", _common_turn_count())
    )


def _build_multipart_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """``_paired_parts`` for pairs of any length. After the first part that differs, no turn counts as agreed."""
    turns = materialize(turns.distinct())
    numbered = KeyedOrder(turns, ["pair", "side"], ["turn"]).scan(turns, place=place())
    parts = materialize(
        _build_paired_parts(
            numbered.withColumn("part", floor((col("place") - 1) / turns_per_row))
        )
    )
    differing = parts.filter(col("agree") < greatest(*map(size, _SIDES)))
    forks = differing.groupBy("pair").agg(F.min("part").alias("fork"))
    agree = when(col("part") > col("fork"), 0).otherwise(col("agree"))
    return salted_join(parts, forks, ["pair"]).withColumn("agree", agree).drop("fork")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by conv_id and split each pair where its sides part.

    Returns conv_id, part, ``prompt`` and ``n_prompt_turns``, the completions ``chosen`` and ``rejected``,
    and in ``chosen_mask`` and ``rejected_mask`` the spans of each completion to compute the loss on.
    A pair is one row, part 0, unless a side has more than ``turns_per_row`` turns. Then it goes on in
    further rows; concatenate their texts in the order of ``part``.

    Turns agree if role and text do; null is empty in both, and texts stay whole and unchanged. They are
    ordered by turn (null first), then role and text, and a repeated row counts once. Equal sides give
    empty completions, and a missing side has no turns. Turns without conv_id form one conversation.
    Other columns are ignored; empty tables give no rows.
    """
    template = template or ChatTemplate()
    turns = _union_sides(chosen, rejected)
    long_pairs = (
        turns.groupBy("pair")
        .count()
        .filter(col("count") > turns_per_row)
        .select("pair")
    )
    long_pairs, has_long_pairs = materialize_with_count(long_pairs)
    parts = _build_paired_parts(
        salted_join(turns, long_pairs, ["pair"], "left_anti").withColumn(
            "part", lit(0).cast("long")
        )
    )
    if has_long_pairs:
        parts = parts.unionByName(
            _build_multipart_pairs(
                salted_join(turns, long_pairs, ["pair"], "left_semi"), turns_per_row
            )
        )

    columns = _split_prompt_and_completions(col("agree"), template)
    return parts.select(
        "pair.conv_id",
        "part",
        *(column.alias(name) for name, column in columns.items()),
    )


def format_pairs(
    pairs: DataFrame, template: ChatTemplate | None = None, text_field: str = "text"
) -> DataFrame:
    """``format_preferences`` for pairs that come as one row each, which needs no shuffle.

    ``chosen`` and ``rejected`` are arrays of turns with a role and a ``text_field``, and are replaced by
    the completions. A null array has no turns; a null turn, role or text is empty. Turns count in their
    order, repeated or not, and each row gives one row. Other columns pass through unless they bear a new name.
    """

    def filled(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", text_field))
        return struct(role.alias("role"), text.alias("text"))

    return (
        pairs.withColumns(
            {side: transform(coalesce(side, array()), filled) for side in _SIDES}
        )
        .withColumn("n_prompt_turns", _common_turn_count())
        .withColumns(
            _split_prompt_and_completions(
                col("n_prompt_turns"), template or ChatTemplate()
            )
        )
    )
