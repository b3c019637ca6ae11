"""Bit-packing of bin indices, ten per 64-bit word.

Grouping, shuffling and transferring rows to Python all have a per-value cost in Spark, however
small the values are. Bin indices range from 1 to 63, with 0 reserved for missing values.
"""

import math
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlab.schema import quoted

_BITS_PER_BIN = 6
_BIN_MASK = 2**_BITS_PER_BIN - 1
_BIN_SHIFTS = range(0, 60, _BITS_PER_BIN)


def pack_bins(bin_cols: Sequence[str]) -> dict[str, Column]:
    """Return expressions that pack ``bin_cols`` into words, keyed by word column name."""
    words = {}
    for word, shifts in _get_word_layout(bin_cols).items():
        terms = (
            f"shiftleft(ifnull({quoted(name)}, 0L), {shift})" for name, shift in shifts
        )
        words[word] = F.expr(" | ".join(terms))
    return words


def unpack_bins(bin_cols: Sequence[str]) -> dict[str, Column]:
    """Return expressions that unpack ``bin_cols`` from their words, keyed by bin column name."""
    return {
        name: F.expr(f"tinyint(nullif(shiftright({word}, {shift}) & {_BIN_MASK}, 0))")
        for word, shifts in _get_word_layout(bin_cols).items()
        for name, shift in shifts
    }


def to_word_array(bin_cols: Sequence[str]) -> Column:
    """Pack ``bin_cols`` into a single array column that ``decode_bin_matrix`` can read."""
    return F.array(*pack_bins(bin_cols).values())


def decode_bin_matrix(word_arrays: pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Decode ``to_word_array`` values into a bin matrix of shape ``(n_features, n_rows)``."""
    n_words = math.ceil(n_features / len(_BIN_SHIFTS))
    words = pc.list_flatten(word_arrays).to_numpy().reshape(-1, n_words).T.copy()
    bins = np.empty((n_features, len(word_arrays)), np.uint8)
    for feature in range(n_features):
        word_index, shift_index = divmod(feature, len(_BIN_SHIFTS))
        bins[feature] = words[word_index] >> _BIN_SHIFTS[shift_index] & _BIN_MASK
    return bins


def _get_word_layout(bin_cols: Sequence[str]) -> dict[str, list[tuple[str, int]]]:
    groups = enumerate(batched(bin_cols, len(_BIN_SHIFTS)))
    return {f"_word_{index}": list(zip(names, _BIN_SHIFTS)) for index, names in groups}
