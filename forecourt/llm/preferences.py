"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import null_to_empty
from forecourt.operators.skew import find_hot_keys, with_group_totals

SIDES = {"chosen": 1, "rejected": 2}
_BOTH_SIDES = 3
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``turn_start``, its role, ``role_end``, its text and ``turn_end``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair as one prompt and two completions with loss masks.

    Both inputs have one row per turn (``conv_id``, ``turn``, ``role``, ``text``) and use the same
    turn numbering within a pair. Output columns:

    - ``conv_id``, and ``fork_turn``: the first turn at which the two sides differ.
    - ``prompt``: the turns before ``fork_turn``, rendered once. ``n_prompt_turns`` counts them.
    - ``chosen`` and ``rejected``: each side's remaining turns. Prompt plus completion is that
      side's full conversation.
    - ``chosen_mask`` and ``rejected_mask``: the spans of each completion included in the loss, as
      zero-based ``[start, end)`` code point offsets. They cover the text and end marker of the
      trained role's turns. Offsets are computed from lengths, so markers in a text have no effect.
    - ``status``: ``identical`` if the sides do not differ, ``no_response`` if a completion has no
      turn from the trained role (e.g. a side is missing), and otherwise ``ok``.
    - ``part``: ``[0]`` for the first ``turns_per_row`` turn numbers, then ``[1]`` and so on.
      If duplicate turn numbers make a part too large, two more elements subdivide it. Very long
      conversations thus span multiple rows, which concatenate in this order, and overload no task.

    Null text is treated as empty, and a null role as the template's ``missing_role``. Turns with a
    null number sort last, and those with a null ``conv_id`` form one pair. Identical rows are
    deduplicated. Distinct rows with the same turn number are all rendered, in a deterministic
    order. Other columns are ignored.
    """
    if turns_per_row < 1:
        raise ValueError("A row must hold at least one turn")
    turns = _normalize_turns(chosen, "chosen", template).unionByName(
        _normalize_turns(rejected, "rejected", template)
    )
    hot_keys = find_hot_keys(turns, ["conv_id"])
    turns = turns.groupBy("conv_id", "turn", "role", "text").agg(
        F.bit_or("sides").alias("sides")
    )

    position = F.col("place")
    is_trained = F.col("role") == template.trained_role
    aggregations = {
        "fork": F.min(F.when(F.col("sides") != _BOTH_SIDES, position)),
        "last_turn": F.max("turn"),
        **{
            f"last_{side}": F.max(
                F.when(is_trained & _has_side(F.col("sides"), side), position)
            )
            for side in SIDES
        },
    }
    turns = turns.withColumn("place", F.coalesce("turn", F.lit(_MAX_TURN)))
    has_responses = (F.col("last_chosen") >= F.col("fork")) & (
        F.col("last_rejected") >= F.col("fork")
    )
    status = (
        F.when(F.isnull("fork"), "identical")
        .when(has_responses, "ok")
        .otherwise("no_response")
    )
    parts = (
        _with_parts(
            with_group_totals(turns, ["conv_id"], aggregations, hot_keys),
            turns_per_row,
            bool(hot_keys),
        )
        .groupBy("conv_id", "part", "fork", status.alias("status"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(position, "role", "text", "sides"))
            ).alias("turns")
        )
    )

    def is_prompt_turn(turn: Column) -> Column:
        return F.coalesce(turn["place"] < F.col("fork"), F.lit(True))

    def build_completion_columns(side: str) -> list[Column]:
        side_turns = F.filter(
            "turns", lambda turn: ~is_prompt_turn(turn) & _has_side(turn["sides"], side)
        )
        return [
            _render_turns(side_turns, template).alias(side),
            _loss_mask_spans(side_turns, template).alias(f"{side}_mask"),
        ]

    prompt_turns = F.filter("turns", is_prompt_turn)
    return parts.select(
        "conv_id",
        "part",
        "status",
        F.nullif("fork", F.lit(_MAX_TURN)).alias("fork_turn"),
        F.size(prompt_turns).alias("n_prompt_turns"),
        _render_turns(prompt_turns, template).alias("prompt"),
        *build_completion_columns("chosen"),
        *build_completion_columns("rejected"),
    )


def _normalize_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        null_to_empty(F.col("text")).alias("text"),
        F.lit(SIDES[side]).alias("sides"),
    )


def _with_parts(turns: DataFrame, turns_per_row: int, may_be_skewed: bool) -> DataFrame:
    turn_number = F.coalesce("turn", "last_turn", F.lit(0))
    paged = turns.withColumn(
        "page", F.call_function("div", turn_number, F.lit(turns_per_row))
    )
    aggregations = {"page_rows": F.count("*")}
    paged = with_group_totals(
        paged, ["conv_id", "page"], aggregations, None if may_be_skewed else {}
    )
    n_buckets = F.ceil(F.col("page_rows") / (len(SIDES) * turns_per_row))
    salted_part = F.array(
        "page", "place", F.pmod(F.xxhash64("role", "text"), n_buckets)
    )
    return paged.withColumn(
        "part", F.when(n_buckets > 1, salted_part).otherwise(F.array("page"))
    )


def _has_side(sides: Column, side: str) -> Column:
    return sides.bitwiseAND(SIDES[side]) != 0


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.turn_start), turn["role"], F.lit(template.role_end))


def _render_body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(turn["text"], F.lit(template.turn_end))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    rendered = F.transform(
        turns,
        lambda t: F.concat(_render_header(t, template), _render_body(t, template)),
    )
    return F.array_join(rendered, "")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(_render_body(turn, template))
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_trained = turn["role"] == template.trained_role
        return make_state(
            end, F.when(is_trained, updated_spans).otherwise(acc["spans"])
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start:int,end:int>>")
    )
    return F.aggregate(turns, initial_state, accumulate_turn)["spans"]
