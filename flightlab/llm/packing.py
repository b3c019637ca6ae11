"""Best-fit packing of tokenized documents into sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal free space. Best-fit
decreasing therefore needs only the piece count per length, and the plan size is bounded by a
function of the capacity alone. Pieces are then assigned to slots by their rank within each length.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from flightlab.llm.encoding import Encoder
from flightlab.llm.tables import map_batches, materialize
from flightlab.sources.tables import create_local_df

SEQUENCE_TOKENS = 2048

_PIECES_PER_SALT = 128
_MAX_SALTS = 2**20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotRange(NamedTuple):
    """Assigns a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and all pieces but the first are full length.
    Returns one row per piece with ``doc_id``, ``piece``, its ``start`` in the document, ``length``,
    ``ids``, ``sequence_id`` and ``offset``. The result does not depend on input partitioning.

    Rows with null or duplicate ids are packed too, since a mixture repeats documents on purpose.
    A null or empty text is encoded as just ``end_id``.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    split_df = _split_into_pieces(docs, encoder, capacity, end_id)
    pieces = materialize(
        split_df.withColumn("lot", F.xxhash64(*split_df.columns)), "pieces"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan_schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_local_df(
        docs.sparkSession, plan_best_fit(histogram, capacity), plan_schema
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            *split_df.columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, filling whole ranges of sequences at once.

    Each length splits off at most two ranges, and filling a range at least halves its free space,
    so the plan has ``O(capacity * log2(capacity))`` entries.
    """
    # The range with full capacity represents all sequences that are still empty.
    ranges_by_space = defaultdict(list, {capacity: [range(sum(histogram.values()))]})
    free_spaces, plan = [capacity], []

    def add_open_range(space: int, sequences: range) -> None:
        if space and sequences:
            ranges_by_space[space].append(sequences)
            insort(free_spaces, space)

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            space = free_spaces.pop(bisect_left(free_spaces, length))
            sequences = ranges_by_space[space].pop()
            per_sequence = min(space // length, count - rank)
            used = sequences[: (count - rank) // per_sequence]
            plan.append(
                SlotRange(
                    length,
                    rank,
                    per_sequence * len(used),
                    used.start,
                    per_sequence,
                    capacity - space,
                )
            )
            rank += per_sequence * len(used)
            add_open_range(space, sequences[len(used) :])
            add_open_range(space - per_sequence * length, used)
    return plan


def _split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode_batches(batches, end_id):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            row = np.repeat(np.arange(len(batch)), piece_counts)
            piece = concat_ranges(0, piece_counts)
            end = doc_lengths[row] - (piece_counts[row] - 1 - piece) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        encode_and_split,
        _PIECE_SCHEMA,
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    salt_counts = [
        (length, math.ceil(n / _PIECES_PER_SALT)) for length, n in histogram.items()
    ]
    salt_counts_df = create_local_df(
        pieces.sparkSession, salt_counts, "length long, n_lanes long"
    )
    salted_df = pieces.join(F.broadcast(salt_counts_df), "length").withColumn(
        "lane", F.pmod("lot", F.least("n_lanes", F.lit(_MAX_SALTS)))
    )
    bucket_size = F.count("*")
    rank_offset = (
        F.sum(bucket_size).over(Window.partitionBy("length").orderBy("lane"))
        - bucket_size
    )
    offsets_df = salted_df.groupBy("length", "lane").agg(
        rank_offset.alias("lane_start")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "piece", "start", "ids"
    )
    return salted_df.join(
        offsets_df.hint("shuffle_hash"), ["length", "lane"]
    ).withColumn("rank", F.col("lane_start") + F.row_number().over(bucket_window) - 1)
