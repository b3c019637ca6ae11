"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A byte-level tokenizer pre-tokenizes text into words from left to right and encodes each word
independently. Pre-tokenization has no lookbehind and only a few characters of lookahead. So if a
chunk is aligned with the full text, its word boundaries are valid except near its end, and the next
chunk is aligned from the first valid boundary they share. The two chunks are spliced there. If an
overlap has no shared boundary, the document is re-chunked with a larger overlap.

SentencePiece BPE has no such pre-tokenization, but its merges only produce vocabulary pieces. If no
piece extends from a word into a space, every single space between two words is a valid boundary.
"""

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flightlab.llm.arrays import run_boundaries, slice_text_batches
from flightlab.llm.encoding import Encoder, compute_text_lengths
from flightlab.llm.tables import map_batches, deduplicate_by_id, materialize

_OVERLAP_GROWTH_FACTOR = 8
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")

# Pre-tokenizer lookahead past a word: distinguishing "'re" from "'r" takes three characters.
_LOOKAHEAD = 3

# Maps each word boundary in a chunk's overlap to the number of tokens discarded by splicing there.
_BOUNDARIES = pa.map_(pa.int32(), pa.int32())
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "chunk": pa.int64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "head": _BOUNDARIES,
        "tail": _BOUNDARIES,
    }
)


class _WordBoundaries(NamedTuple):
    """A chunk's token count, word-initial token indices and token-to-character-offset lookup."""

    n_tokens: int
    openers: list[int]
    start_of: Callable[[int], int]


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each document's ``n_bytes``, ``n_tokens`` and the ``n_chunks`` it was encoded in.

    The counts match those from encoding the full text. Texts of at most ``chunk_chars`` bytes are
    encoded as one chunk, as are all texts if the tokenizer has no provably stable boundaries.
    Null and empty texts count as zero. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must have at least one character")
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    needs_chunking = (
        F.zeroifnull(F.octet_length("text")) > chunk_chars
    ) & encoder.has_stable_boundaries
    results = [
        compute_text_lengths(docs.where(~needs_chunking), encoder).withColumn(
            "n_chunks", F.lit(1)
        )
    ]
    pending = docs.where(needs_chunking)
    overlap = overlap_chars
    # Chunks are CPU-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        stride = max(chunk_chars, overlap)
        chunks = _split_into_chunks(pending, stride, overlap).repartition(
            n_tasks, "doc_id", "chunk"
        )
        counts = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, encoder, stride, overlap)),
            "token-counts",
        )
        results.append(counts.where("aligned").drop("aligned"))
        unaligned_ids = counts.where("NOT aligned").select("doc_id")
        if unaligned_ids.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending = materialize(
            pending.join(unaligned_ids, "doc_id", "left_semi"), "unaligned"
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks = [
                {
                    **doc,
                    "text": doc["text"][start : start + stride + overlap],
                    "chunk": chunk_index,
                }
                for doc in batch.to_pylist()
                for chunk_index, start in enumerate(
                    range(0, max(len(doc["text"]) - overlap, 1), stride)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    docs_with_size = docs.withColumn("n_bytes", F.octet_length("text"))
    return map_batches(
        docs_with_size,
        chunk_batches,
        "doc_id long, text string, n_bytes long, chunk long",
    )


def _encode_chunks(
    chunks: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    # A special token truncated at the end of a chunk is mistokenized from its first character on.
    safe_overlap = (
        overlap - _LOOKAHEAD - max(map(len, encoder.added_tokens.values()), default=0)
    )

    def summarize_chunk(text: str) -> dict:
        n_tokens, word_start_tokens, char_offset = _encode_with_word_boundaries(
            encoder, text
        )
        head_boundaries = ((char_offset(token), token) for token in word_start_tokens)
        tail_boundaries = (
            (char_offset(token) - stride, n_tokens - token)
            for token in reversed(word_start_tokens)
        )
        return {
            "n_tokens": n_tokens,
            "head": dict(
                takewhile(lambda boundary: boundary[0] < safe_overlap, head_boundaries)
            ),
            "tail": dict(takewhile(lambda boundary: boundary[0] >= 0, tail_boundaries)),
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = [
                {**chunk, **summarize_chunk(chunk["text"])}
                for chunk in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_CHUNK_SCHEMA)

    return map_batches(chunks, encode_batches, from_arrow_schema(_ENCODED_CHUNK_SCHEMA))


def _encode_with_word_boundaries(encoder: Encoder, text: str) -> _WordBoundaries:
    if encoder.is_sentencepiece:
        offsets = encoder.tokenizer.encode_as_offset_mapping(text)["offsets"]
        space_offsets = {space.start() for space in _SPACE_BETWEEN_WORDS.finditer(text)}
        word_start_tokens = [
            token for token, (start, _) in enumerate(offsets) if start in space_offsets
        ]
        return _WordBoundaries(
            len(offsets), word_start_tokens, lambda token: offsets[token][0]
        )
    # Disable the post-processor: it adds no tokens here, but may trim the offsets.
    encoder.tokenizer.post_processor = None
    encoding = encoder.tokenizer.encode(text, add_special_tokens=False)
    word_start_tokens = run_boundaries(np.array(encoding.word_ids))[:-1].tolist()
    return _WordBoundaries(
        len(encoding),
        word_start_tokens,
        lambda token: encoding.token_to_chars(token)[0],
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each document's tokens, subtracting overlaps, and flag whether all its chunks aligned."""
    previous_tail = F.expr("lag(tail) OVER (PARTITION BY doc_id ORDER BY chunk)")
    splice_point = F.array_min(
        F.array_intersect(F.map_keys("tail_before"), F.map_keys("head"))
    )
    n_discarded = F.col("tail_before")[splice_point] + F.col("head")[splice_point]
    return (
        chunks.withColumn("tail_before", previous_tail)
        .groupBy("doc_id")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            (F.sum("n_tokens") - F.zeroifnull(F.sum(n_discarded))).alias("n_tokens"),
            F.count("*").cast("int").alias("n_chunks"),
            (F.count(splice_point) == F.count("*") - 1).alias("aligned"),
        )
    )
