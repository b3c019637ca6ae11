"""Group word windows into super-k-mers: runs of consecutive windows that share a minimiser.

A window's minimiser is the smallest hash of its short word n-grams, so identical windows have the
same minimiser regardless of position. A run of ``n`` windows of ``k`` words is packed into one
string of ``n + k - 1`` words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from flightlab.llm.arrays import lengths_to_offsets, concat_ranges, run_boundaries

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Super-k-mers, as (doc_id, start word, word count) spans in ``places`` and text in ``strings``."""

    places: np.ndarray
    strings: pa.Array

    @classmethod
    def concatenate(cls, batches: list["Runs"]) -> "Runs":
        """Concatenate batches of runs, preserving their order."""
        spans, strings = zip(*batches)
        return cls(np.concatenate(spans), pa.concat_arrays(strings))

    def take(self, rows: np.ndarray) -> "Runs":
        """Return the runs at the given row indices."""
        return Runs(self.places[rows], self.strings.take(rows))

    def are_copies(self) -> np.ndarray:
        """Return a mask of the runs that exactly duplicate a run with a smaller ``doc_id``."""
        string_codes = self.strings.dictionary_encode().indices.to_numpy()
        return _seen_in_earlier_doc(string_codes, self.places[:, 0])

    def repeated_places(self, window: int) -> np.ndarray:
        """Return the spans covered by windows that also occur here with a smaller ``doc_id``.

        Sorting by hash first filters out unique windows. The remaining candidates are sorted by
        their words, so hash collisions cannot cause false matches.
        """
        word_lists = pc.ascii_split_whitespace(self.strings)
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
        doc_ids, run_starts, sizes = self.places.T
        run_ids = np.repeat(np.arange(len(sizes)), sizes - window + 1)
        offsets = lengths_to_offsets(sizes)
        starts = concat_ranges(offsets[:-1], sizes - window + 1)
        is_candidate = _duplicate_mask(
            _rolling_hashes(word_ids.astype(np.uint64), window)[starts]
        )
        run_ids = run_ids[is_candidate]
        starts = starts[is_candidate]
        window_keys = sliding_window_view(word_ids, window)[starts].view(
            f"V{window * word_ids.itemsize}"
        )
        is_duplicate = _seen_in_earlier_doc(
            np.unique(window_keys.ravel(), return_inverse=True)[1], doc_ids[run_ids]
        )
        run_ids = run_ids[is_duplicate]
        starts = starts[is_duplicate]
        boundaries = run_boundaries(run_ids, starts - np.arange(len(starts)))
        run_ids = run_ids[boundaries[:-1]]
        starts = starts[boundaries[:-1]]
        span_starts = run_starts[run_ids] + starts - offsets[run_ids]
        return np.column_stack(
            [doc_ids[run_ids], span_starts, np.diff(boundaries) + window - 1]
        )


class Windows:
    """Sliding windows of ``size`` words over a document batch, with their hashes and minimisers."""

    def __init__(self, docs: pa.RecordBatch, size: int, minimiser_words: int):
        texts = pc.ascii_trim_whitespace(
            docs["text"].cast(pa.large_string()).fill_null("")
        )
        word_lists = pc.ascii_split_whitespace(texts)
        self._size = size
        self._words = word_lists.flatten()
        self._doc_ids = docs["doc_id"].to_numpy()
        self._first_words = word_lists.offsets.to_numpy()
        window_counts = np.maximum(np.diff(self._first_words) - size + 1, 0)
        self._docs = np.repeat(np.arange(len(window_counts)), window_counts)
        self._starts = concat_ranges(self._first_words[:-1], window_counts)

        encoded = self._words.cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices
        ]
        self.hashes = _rolling_hashes(word_hashes, size)[self._starts]
        min_hashes = _rolling_hashes(word_hashes, minimiser_words)
        for _ in range(size - minimiser_words):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        self.minimisers = min_hashes[self._starts]

    def distinct_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimiser and window count of each distinct run."""
        boundaries = run_boundaries(self._docs, self.minimisers)
        _, first_indices = np.unique(
            np.add.reduceat(self.hashes, boundaries[:-1]), return_index=True
        )
        return (
            self.minimisers[boundaries[first_indices]],
            np.diff(boundaries)[first_indices],
        )

    def pack(self, keys: np.ndarray) -> tuple[np.ndarray, Runs]:
        """Merge consecutive windows with equal keys into runs and return (run keys, runs)."""
        boundaries = run_boundaries(self._docs, keys)
        doc_indices = self._docs[boundaries[:-1]]
        starts = self._starts[boundaries[:-1]]
        sizes = np.diff(boundaries) + self._size - 1
        words = self._words.take(concat_ranges(starts, sizes))
        word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(sizes), words)
        spans = np.column_stack(
            [self._doc_ids[doc_indices], starts - self._first_words[doc_indices], sizes]
        )
        return keys[boundaries[:-1]], Runs(
            spans, pc.binary_join(word_lists, pa.scalar(" ", words.type))
        )


def _rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of ``size`` words."""
    hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    equals_next = np.diff(values[order]) == 0
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return is_duplicate


def _seen_in_earlier_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose ``doc_id`` is greater than the minimum in their group."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]
