"""Exact substring deduplication across documents, using super-k-mer partitioning.

Runs of windows are packed into strings and shuffled to their minimiser's bucket, where a sort finds
the exact duplicate windows. Skew is mitigated in three ways. Runs that a task sees under several
ids are deduplicated map-side, so only the first copy's text is shuffled. A counting pass detects
buckets skewed by a frequent minimiser, and their windows are partitioned by window hash instead.
Finally, a bucket that still receives many copies of a run deduplicates them incrementally.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from flightlab.llm.arrays import run_boundaries, slice_text_batches
from flightlab.llm.superkmers import Runs, Windows
from flightlab.llm.tables import (
    map_batches,
    deduplicate_by_id,
    materialize,
    estimate_task_count,
)

_MINIMISER_WORDS = 3
_BUCKETS_PER_TASK = 4

# The skew bitmap sent to each task has one bit per bucket, so this caps it at 4 MB.
_MAX_BUCKETS = 2**25

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUPED_TEXT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


class _PartitionPlan(NamedTuple):
    """Maps windows of ``window`` words to buckets. ``crowded`` is a bitmap of skewed buckets."""

    window: int
    n_buckets: int
    crowded: np.ndarray

    def windows(self, docs: pa.RecordBatch) -> Windows:
        return Windows(docs, self.window, min(_MINIMISER_WORDS, self.window))

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.n_buckets)).astype(np.int64)

    def keys(self, windows: Windows) -> np.ndarray:
        bucket = self.bucket(windows.minimisers)
        is_skewed = self.crowded[bucket >> 6] >> (bucket & 63) & 1
        return np.where(is_skewed, windows.hashes, windows.minimisers)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    keep: Sequence[str] = (),
    bucket_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every passage of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Words are split on ASCII whitespace and compared
    without normalization; removing a word also removes its trailing whitespace. Each output row has
    ``doc_id``, the ``keep`` columns, the remaining ``text``, the original ``n_words``,
    ``n_removed`` and the ``removed`` spans as word positions. One bucket is created per
    ``bucket_bytes`` of text.

    Repeats within a single document are preserved, as are null texts and texts shorter than a
    window. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if window < 2 or bucket_bytes < 1:
        raise ValueError(
            "a window needs at least two words, and a bucket at least one byte"
        )
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text", *keep))
    duplicate_spans = _find_duplicate_spans(
        docs.select("doc_id", "text"), window, bucket_bytes
    )
    by_document = materialize(duplicate_spans, "repeats").groupBy("doc_id")
    doc_spans = by_document.agg(
        F.flatten(F.collect_list(F.array("start", "size"))).alias("places")
    )
    passthrough = F.struct(
        "doc_id", *(name for name in keep if name not in _DEDUPED_TEXT_SCHEMA.names)
    )
    joined = docs.select("doc_id", "text", passthrough.alias("carried")).join(
        doc_spans.hint("shuffle_hash"), "doc_id", "left"
    )
    schema = StructType(
        [joined.schema["carried"], *from_arrow_schema(_DEDUPED_TEXT_SCHEMA)]
    )
    return map_batches(joined, _remove_spans_from_batches, schema).select(
        "carried.*", *_DEDUPED_TEXT_SCHEMA.names
    )


def _find_duplicate_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    routing = _plan_partitioning(docs, window, bucket_bytes)
    n_tasks = estimate_task_count(docs, routing.n_buckets, _BUCKETS_PER_TASK)
    map_fn = partial(_partition_runs, routing)
    reduce_fn = partial(_find_duplicates_in_buckets, window, bucket_bytes)
    blocks = map_batches(docs, map_fn, "bucket long, places binary, strings binary")
    shuffled = blocks.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")
    return map_batches(shuffled, reduce_fn, "doc_id long, start int, size int")


def _plan_partitioning(
    docs: DataFrame, window: int, bucket_bytes: int
) -> _PartitionPlan:
    """Estimate each bucket's load and flag buckets with over twice the mean as skewed."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = min(math.ceil(n_bytes / bucket_bytes), _MAX_BUCKETS)
    routing = _PartitionPlan(
        window, n_buckets, np.zeros(math.ceil(n_buckets / 64), np.int64)
    )

    def count_bucket_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            minimisers, sizes = routing.windows(batch).distinct_runs()
            buckets, inverse = np.unique(
                routing.bucket(minimisers), return_inverse=True
            )
            load = np.bincount(inverse, sizes).astype(np.int64)
            yield pa.record_batch({"bucket": buckets, "load": load})

    partial_loads = map_batches(docs, count_bucket_loads, "bucket long, load long")
    loads = materialize(
        partial_loads.groupBy("bucket").agg(F.sum("load").alias("load")), "bucket-loads"
    )
    mean_load = (loads.agg(F.sum("load")).first()[0] or 0) / n_buckets
    skewed = loads.where(F.col("load") > 2 * mean_load).groupBy(
        F.shiftright("bucket", 6)
    )
    for bitmap_index, bits in skewed.agg(
        F.expr("bit_or(shiftleft(1L, int(bucket % 64)))")
    ).collect():
        routing.crowded[bitmap_index] = bits
    return routing


def _partition_runs(
    routing: _PartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed blocks of runs by bucket. Blocks with null strings hold known duplicates."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in slice_text_batches(batches):
        windows = routing.windows(batch)
        keys, runs = windows.pack(routing.keys(windows))
        if not len(keys):
            continue
        buckets = routing.bucket(keys)
        is_duplicate = runs.are_copies()
        arbitrary_bucket = batch["doc_id"][0].as_py() % routing.n_buckets
        blocks = [
            (
                arbitrary_bucket,
                compress(_serialize_spans(runs.places[is_duplicate])),
                None,
            )
        ]
        order = np.flatnonzero(~is_duplicate)[
            np.argsort(buckets[~is_duplicate], stable=True)
        ]
        runs, buckets = runs.take(order), buckets[order]
        boundaries = run_boundaries(buckets)
        by_bucket = pa.LargeListArray.from_arrays(boundaries, runs.strings)
        lines = pc.binary_join(by_bucket, pa.scalar("\n", pa.large_string()))
        for (start, end), text in zip(pairwise(boundaries), lines):
            span_bytes = _serialize_spans(runs.places[start:end])
            blocks.append(
                (buckets[start], compress(span_bytes), compress(text.as_buffer()))
            )
        yield pa.record_batch(
            list(map(list, zip(*blocks))), ["bucket", "places", "strings"]
        )


def _serialize_spans(spans: np.ndarray) -> bytes:
    """Serialize spans with a byte shuffle, which groups their zero bytes for better compression."""
    return np.ascontiguousarray(spans, "<i8").view(np.uint8).T.tobytes()


def _deserialize_spans(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(24, -1).T.copy().view("<i8")


def _find_duplicates_in_buckets(
    window: int, bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in zip(*batch.columns))
    for _, bucket_blocks in groupby(blocks, key=lambda block: block[0].as_py()):
        for spans in _find_bucket_duplicates(bucket_blocks, window, 4 * bucket_bytes):
            doc_ids, starts, sizes = spans.T
            columns = [doc_ids, starts.astype(np.int32), sizes.astype(np.int32)]
            yield pa.record_batch(columns, ["doc_id", "start", "size"])


def _find_bucket_duplicates(
    blocks: Iterable[tuple], window: int, buffer_limit: int
) -> Iterator[np.ndarray]:
    """Yield one bucket's duplicate spans.

    Buffered runs are deduplicated whenever they exceed ``buffer_limit`` bytes.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    buffered, n_bytes = [], 0
    for _, compressed_spans, compressed_strings in blocks:
        spans = _deserialize_spans(decompress(compressed_spans.as_buffer()))
        if not compressed_strings.is_valid:
            yield spans
            continue
        lines = pa.array(
            [decompress(compressed_strings.as_buffer())], pa.large_string()
        )
        buffered.append(Runs(spans, pc.split_pattern(lines, "\n").flatten()))
        n_bytes += lines.nbytes
        if n_bytes > buffer_limit:
            runs = Runs.concatenate(buffered)
            is_duplicate = runs.are_copies()
            yield runs.places[is_duplicate]
            buffered = [runs.take(np.flatnonzero(~is_duplicate))]
            n_bytes = buffered[0].strings.nbytes
            buffer_limit = max(buffer_limit, 2 * n_bytes)
    if buffered:
        yield Runs.concatenate(buffered).repeated_places(window)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        rows = [
            (
                _remove_spans(text, spans.values.to_numpy().reshape(-1, 2))
                if spans.is_valid
                else (text, len((text or b"").split()), 0, [])
            )
            for text, spans in zip(texts, batch["places"])
        ]
        deduped = pa.record_batch(
            list(map(list, zip(*rows))), schema=_DEDUPED_TEXT_SCHEMA
        )
        yield deduped.add_column(0, "carried", batch["carried"])


def _remove_spans(
    text: bytes, spans: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove possibly overlapping (start, size) word spans; return a ``_DEDUPED_TEXT_SCHEMA`` row."""
    is_space = _IS_WHITESPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(word_offsets))
        for positions in (spans[:, 0], spans.sum(axis=1))
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    removed_bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
    kept_offsets = [0, *word_offsets[removed_bounds].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in batched(kept_offsets, 2)
    )
    return (
        remaining_text,
        len(is_removed) - 1,
        int(is_removed.sum()),
        list(batched(removed_bounds.tolist(), 2)),
    )
