"""Token ids of whole texts from a public tokenizer file.

In tables, token ids are binary strings of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from flightlab.llm.arrays import (
    to_binary_array,
    flatten_string_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from flightlab.llm.tables import map_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_BYTES_AT_ONCE = 2 * 2**20
_REMEMBERED_BYTES = 8 * 2**20
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 128

# The white space of Unicode beyond ASCII, and the last two bytes of each in UTF-8.
_WIDE_SPACES = [
    character for character in map(chr, range(0x80, 0x3001)) if character.isspace()
]
_WIDE_SPACE_ENDS = [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]


class Encoder:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, which travels with the tasks.

    The default is ``DEFAULT_TOKENIZER`` in the folder that ``TOKENIZER_DIR`` names. Ids are the
    library's, without added special tokens, truncation or padding.

    A plain byte-level tokenizer ends a token wherever white space follows anything else, or a stop
    or comma follows a letter, and looks across that point in neither direction. For those, a task
    has the library encode each distinct word between such points once, and gathers the texts' ids
    from a bounded memory of words.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._content = file.read_bytes()
        self.is_sentencepiece = file.suffix == ".model"
        definition = {} if self.is_sentencepiece else json.loads(self._content)
        self.is_byte_level = bool(definition) and _is_plain_byte_level(definition)
        self.has_stable_boundaries = self.is_byte_level or (
            self.is_sentencepiece and _merges_within_words(self._content)
        )
        self.added_tokens = {
            t["id"]: t["content"] for t in definition.get("added_tokens", ())
        }
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, ID_TYPE)
        self._id_offsets = np.zeros(1, np.int64)

    @cached_property
    def tokenizer(self) -> Tokenizer | SentencePieceProcessor:
        """The library's own object, kept to the one core that its task has."""
        if self.is_sentencepiece:
            return SentencePieceProcessor(model_proto=self._content, num_threads=1)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # This cache outlives its tokenizer, so a worker would grow with every task it runs.
            tokenizer.model._resize_cache(0)
        return tokenizer

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each followed by ``end_id`` if given, and offsets."""
        if self.is_byte_level:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = self._encode_whole(texts.fill_null("").to_pylist())
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch], end_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Small slices of the batches, each with what ``encode`` gives for its ``text``."""
        for batch in slice_text_batches(batches, _BYTES_AT_ONCE):
            yield batch, *self.encode(batch["text"], end_id)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.empty(0, ID_TYPE)]
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            some = texts[start : start + _STRINGS_PER_CALL]
            if self.is_sentencepiece:
                lists = self.tokenizer.encode(some)
            else:
                encodings = self.tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
                lists = (encoding.ids for encoding in encodings)
            encoded += [np.array(ids, ID_TYPE) for ids in lists]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_string_bytes(texts)
        cuts = _word_boundary_mask(data)
        cuts[text_offsets] = True
        word_offsets = np.flatnonzero(cuts)
        words = self._remember(to_binary_array(data, word_offsets))
        sizes = np.diff(self._id_offsets)[words]
        ids = self._ids[concat_ranges(self._id_offsets[words], sizes)]
        return (
            ids,
            lengths_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the memory, to which the new ones are added with their ids."""
        while self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_latest()
        n_known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = coded.dictionary

        # Few long strings encode faster than many short ones, so new words stay joined where safe.
        data, offsets = flatten_string_bytes(self._words[n_known:])
        apart = ~_word_boundary_mask(data)[offsets]
        apart[::_WORDS_PER_STRING] = True
        strings = to_binary_array(data, offsets[apart]).cast(pa.large_string())
        ids, _ = self._encode_whole(strings.to_pylist())
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return coded.indices.to_numpy()[n_known:]

    def _forget_latest(self) -> None:
        """Drop the quarter of the words that came last, and so tend to be the rarest."""
        n_kept = len(self._words) * 3 // 4
        self._words, self._id_offsets = (
            self._words[:n_kept],
            self._id_offsets[: n_kept + 1],
        )
        self._ids = self._ids[: self._id_offsets[-1]]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes each id stands for. Byte-level tokens spell a byte as one character."""
        vocabulary = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        sizes[list(self.added_tokens)] = [
            len(text.encode()) for text in self.added_tokens.values()
        ]
        return sizes


def compute_text_lengths(table: DataFrame, encoder: Encoder) -> DataFrame:
    """Every row with its ``text`` replaced by that text's ``n_bytes`` and ``n_tokens``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, offsets in encoder.encode_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            n_tokens = pa.array(np.diff(offsets))
            measured = batch.append_column("n_bytes", n_bytes).append_column(
                "n_tokens", n_tokens
            )
            yield measured.drop_columns("text")

    table = table.drop("n_bytes", "n_tokens")
    others = StructType(list(table.drop("text").schema))
    return map_batches(
        table, measure, others.add("n_bytes", "long").add("n_tokens", "long")
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """For each offset, whether it is a point across which no byte-level token reaches."""
    at = np.flatnonzero(((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)) + 1
    cuts = np.zeros(len(data) + 1, bool)
    cuts[at] = True
    wide = at[data[at - 1] > 127]
    cuts[wide] = ~np.isin(
        data[wide - 2].astype(np.int32) << 8 | data[wide - 1], _WIDE_SPACE_ENDS
    )
    stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    cuts[stops] = np.isin(data[stops - 1], list(string.ascii_letters.encode()))
    return cuts


def _merges_within_words(model: bytes) -> bool:
    """Whether a sentencepiece model is a BPE in which no piece runs from a word into a space.

    A BPE's scores are whole ranks. Unigram scores are summed over the whole text in single
    precision, so there a word's pieces can depend on how much came before it.
    """
    tokenizer = SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(number) for number in range(len(tokenizer))]
    return (
        "▁" in pieces
        and all(
            tokenizer.get_score(number).is_integer() for number in range(len(pieces))
        )
        and not any(re.search("[^▁]▁| ", piece) for piece in pieces)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether texts go unchanged through the standard byte-level split into a lossless BPE."""
    split = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    altered = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(map(model.get, altered))
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", ())
        )
    )
