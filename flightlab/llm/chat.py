"""Deduplicate cumulative conversation snapshots and render the conversations for training.

Logs often contain one snapshot of a conversation per request, each a few turns longer. Every turn
gets a 128-bit rolling hash of the prefix ending at it. A conversation whose final hash matches a
proper prefix of another is a snapshot of that one, and an anti-join drops it before rendering.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm.tables import RangePartitionedOrder, materialize
from flightlab.operators.placement import broadcast_if_small

_TURN_COLUMNS = ["conv_id", "place", "digest"]
_PREFIX_KEYS = ["position", "hash_a", "hash_b"]


class ChatTemplate(NamedTuple):
    """Delimiters and role settings for rendering a turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the maximal conversations in a table of ``conv_id, turn, role, text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one, or duplicate one
    with a smaller id. The output has ``conv_id``, ``part``, ``n_turns``, ``text`` and
    ``loss_spans``: the zero-based character ranges of the trained role's texts, including end
    markers. Each conversation yields one row (part 0) unless it exceeds ``turns_per_part`` turns,
    in which case it is split into several parts to bound row size.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by role and then
    by text hash. Duplicate rows count once. Null text is treated as empty, a null role defaults to
    the template's ``missing_role``, and turns with a null ``conv_id`` are dropped.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part needs at least one turn, not {turns_per_part}")
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct(
            F.isnull("turn").alias("unnumbered"), "turn", role.alias("role")
        ).alias("place"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    part = F.expr(f"int((position - 1) DIV {turns_per_part})")
    hashed = _prefix_hashes(turns.select(*_TURN_COLUMNS).distinct())
    prefixes = materialize(hashed.withColumn("part", part), "prefixes")
    # Few turns overflow part 0, so this is usually broadcast and only the groupBy shuffles texts.
    overflow = broadcast_if_small(
        prefixes.filter("part > 0").select(*_TURN_COLUMNS, "part")
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("place", "digest", "place.role", "text"))
    )
    parts = (
        turns.join(overflow, _TURN_COLUMNS, "left")
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(sorted_turns.alias("turns"))
        .join(
            _maximal_conversation_parts(prefixes).hint("shuffle_hash"),
            ["conv_id", "part"],
            "left_semi",
        )
    )
    rendered = F.transform("turns", lambda turn: _render_turn(turn, template))
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("turns"), template).alias("loss_spans"),
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` and two running sums of (position, role, text) hashes."""
    order = RangePartitionedOrder(turns, ["conv_id"], ["place", "digest"])
    numbered = order.running_sums(order.rows, {"position": F.lit(1)})
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "place.role", "digest").cast(
            "decimal(19, 0)"
        )
        for name in ("hash_a", "hash_b")
    }
    return order.running_sums(numbered, turn_hashes).select(
        *_TURN_COLUMNS, *_PREFIX_KEYS
    )


def _maximal_conversation_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts of conversations that no other extends, keeping the lowest duplicate id."""
    final_prefixes = prefixes.groupBy("conv_id").agg(
        F.max(F.struct(*_PREFIX_KEYS)).alias("prefix"), F.max("part").alias("last_part")
    )
    candidates = final_prefixes.groupBy("prefix", "last_part").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_ending")
    )
    prefix_counts = prefixes.groupBy(F.struct(*_PREFIX_KEYS).alias("passed")).count()
    is_extended = (F.col("prefix") == F.col("passed")) & (
        F.col("count") > F.col("n_ending")
    )
    maximal = candidates.join(prefix_counts, is_extended, "left_anti")
    return maximal.select(
        "conv_id", F.explode(F.sequence(F.lit(0), "last_part")).alias("part")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )
    return F.concat(header, turn["text"], F.lit(template.after_text))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(_render_turn(turn, template))
        start = end - F.length(turn["text"]) - len(template.after_text)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans)["spans"]
