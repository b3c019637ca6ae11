"""Temperature sampling: smooth the sources' token shares, then sample documents by those weights.

A source's weight is proportional to its token share raised to an exponent: 1 keeps the natural
distribution, and 0 makes it uniform. Lowering the exponent increases both the entropy of the
weights and the number of epochs over the smallest source.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flightlab.llm.tables import (
    RangePartitionedOrder,
    salted_left_join,
    deduplicate_by_id,
    materialize,
)

# A single aggregation evaluates every midpoint that five bisection steps could visit.
_STEPS_PER_PASS = 2**5
_SEARCH_PASSES = 4


class Mixture(NamedTuple):
    """The chosen ``exponent``, the ``sources`` with weights and quotas, and the sampled ``draws``."""

    exponent: float
    sources: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    block_tokens: int = 2**20,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens (default: the corpus size) from ``doc_id, source, n_tokens`` rows.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` times the entropy of
    uniform weights, or until a source would exceed ``max_epochs``. Each source's documents are
    hashed into blocks of about ``block_tokens`` tokens. Every epoch reads the blocks in a new
    seeded order, and sampling stops before the first document that would exceed the source's
    quota.

    Each sampled row has ``doc_id``, ``source``, ``n_tokens``, ``epoch``, the source's ``weight``
    and a ``position`` from 0 to 1. Sorting by position interleaves the sources evenly.

    Null is treated as a separate source. Documents with a null or zero token count are never
    sampled. The input is deduplicated with ``deduplicate_by_id``. The result does not depend on how
    the input is partitioned.
    """
    if not 0 <= target_entropy <= 1 or block_tokens < 1:
        raise ValueError(
            "the target entropy must be 0 to 1, and blocks need at least one token"
        )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("pool")
    doc_sizes = materialize(
        docs.select("doc_id", F.col("n_tokens").cast("long"), source_key), "sizes"
    )
    doc_sizes = deduplicate_by_id(doc_sizes).filter("n_tokens > 0")
    totals = materialize(
        doc_sizes.groupBy("pool").agg(F.sum("n_tokens").alias("tokens")), "sources"
    )
    total_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = total_tokens if budget is None else budget
    if total_tokens and not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{max_epochs} epochs of {total_tokens} tokens cannot give {budget}"
        )

    exponent, scale = (
        _search_exponent(totals, budget, target_entropy, max_epochs)
        if total_tokens
        else (1.0, 1)
    )
    weight = F.pow("tokens", exponent) / scale
    quota = F.least(
        F.round(weight * budget), F.floor(F.col("tokens") * max_epochs)
    ).cast("long")
    sources = totals.withColumns({"weight": weight, "quota": quota})
    samples = _sample_documents(doc_sizes, sources, block_tokens, seed)
    return Mixture(
        exponent, sources.select("pool.source", "tokens", "weight", "quota"), samples
    )


def _search_exponent(
    totals: DataFrame, budget: int, target_entropy: float, max_epochs: float
) -> tuple[float, float]:
    """Return the exponent and its normalizing constant, the sum of ``tokens ** exponent``."""

    def exceeds_max_epochs(trial: Row) -> bool:
        return budget * trial.weight_per_token > max_epochs

    def meets_stop_condition(trial: Row) -> bool:
        meets_target = (
            trial.entropy >= target_entropy * math.log(trial.n_sources) - 1e-12
        )
        return meets_target or exceeds_max_epochs(trial)

    low, high = 0.0, 1.0
    for _ in range(_SEARCH_PASSES):
        trials = _evaluate_exponents(totals, low, high)
        last = max(
            (step for step, trial in enumerate(trials) if meets_stop_condition(trial)),
            default=0,
        )
        lower = trials[last]
        upper = trials[min(last + 1, _STEPS_PER_PASS)]
        low, high = lower.exponent, upper.exponent
        if low == high:
            break
    chosen = upper if exceeds_max_epochs(lower) else lower
    return chosen.exponent, chosen.scale


def _evaluate_exponents(totals: DataFrame, low: float, high: float) -> list[Row]:
    """Evaluate evenly spaced exponents in Spark, as there may be too many sources to collect."""
    grid = [
        low + (high - low) * step / _STEPS_PER_PASS
        for step in range(_STEPS_PER_PASS + 1)
    ]
    raw_weight = F.pow("tokens", "exponent")
    scale = F.sum(raw_weight)
    trials = totals.select("tokens", F.explode(F.lit(grid)).alias("exponent")).groupBy(
        "exponent"
    )
    metrics = trials.agg(
        scale.alias("scale"),
        (F.log(scale) - F.sum(raw_weight * F.log(raw_weight)) / scale).alias("entropy"),
        (F.max(raw_weight / F.col("tokens")) / scale).alias("weight_per_token"),
        F.count("*").alias("n_sources"),
    )
    return sorted(metrics.collect())


def _sample_documents(
    doc_sizes: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    block = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("tokens") / block_tokens)
    )
    doc_blocks = salted_left_join(doc_sizes, sources, ["pool"], "doc_id").withColumn(
        "block", block
    )
    doc_blocks = materialize(doc_blocks, "blocks")
    block_epochs = (
        doc_blocks.groupBy("pool", "block", "tokens", "quota")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", F.explode(F.expr("sequence(0, int(quota DIV tokens))")))
        .withColumn("turn", F.xxhash64(F.lit(seed), "pool", "epoch", "block"))
    )
    order = RangePartitionedOrder(block_epochs, ["pool"], ["epoch", "turn", "block"])
    selected_blocks = (
        order.running_sums(order.rows, {"block_end": F.col("size")})
        .filter("block_end - size < quota")
        .selectExpr("pool", "block", "epoch", "block_end - size AS block_start")
    )
    block_window = Window.partitionBy("pool", "block", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"
    )
    position = ((F.col("end") - F.col("n_tokens") / 2) / F.col("quota")).alias(
        "position"
    )
    return (
        doc_blocks.join(selected_blocks, ["pool", "block"])
        .withColumn("end", F.col("block_start") + F.sum("n_tokens").over(block_window))
        .filter("end <= quota")
        .select("doc_id", "pool.source", "n_tokens", "epoch", "weight", position)
    )
