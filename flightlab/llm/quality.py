"""Document quality filtering with two fixed rules and a decision list learned from labeled data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm.decision_list import Rule, first_matching_rule, learn_rules
from flightlab.llm.expressions import evaluate_once
from flightlab.llm.text_statistics import text_counts, text_ratios
from flightlab.operators.sampling import sample_rows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    seed: int = 0,
) -> list[Rule]:
    """Learn document rejection rules from ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    Rules are fitted on a deterministic sample of at most ``max_examples`` labeled documents,
    excluding those the fixed rules already reject. Null and conflicting labels are ignored, and
    duplicate ids count as one example. Returns no rules unless both classes are present.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter("worst = best")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = sample_rows(valid_labels, max_examples, seed, key=["doc_id"])
    counts = F.col("counts")
    ratios = text_ratios(counts)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "best", _text_counts_column())
        .groupBy("doc_id", "best")
        .agg(F.max(counts).alias("counts"))
        .filter(~_fails_base_checks(counts))
        .select("doc_id", "best", *ratios.values())
    )
    values = np.array([row[1:] for row in sorted(examples.collect())], float)
    quality, *features = values.reshape(-1, len(ratios) + 1).T
    return learn_rules(
        dict(zip(ratios, features)), quality == 0, min_precision, seed=seed
    )


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the ``text_counts`` fields, ``base_failed``, ``rejected_by`` and ``kept`` as columns.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, including null and empty texts,
    or with more than ``MAX_REPEATED_PERCENT`` percent of their words in repeats. ``rejected_by`` is
    the first learned rule that matches. A document is kept if neither applies.

    Rows are evaluated independently, even if their ids are null or duplicated. Input columns with
    the same name as an added column are overwritten.
    """
    counts_df = docs.select(F.struct("*").alias("row"), _text_counts_column())
    counts = F.col("counts")
    new_cols = {
        name: counts[name] for name in counts_df.schema["counts"].dataType.names
    }
    new_cols["base_failed"] = _fails_base_checks(counts)
    new_cols["rejected_by"] = first_matching_rule(rules, text_ratios(counts))
    new_cols["kept"] = ~new_cols["base_failed"] & new_cols["rejected_by"].isNull()
    input_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in new_cols
    }
    return counts_df.select(
        *(column.alias(name) for name, column in (input_cols | new_cols).items())
    )


def _text_counts_column() -> Column:
    return evaluate_once(text_counts(F.col("text"))).alias("counts")


def _fails_base_checks(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive
