"""Tests that token files round-trip exactly and the Elias-Fano index is near-optimal in size."""

import math
import mmap
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from flightlab.llm import queries
from flightlab.llm.elias_fano import EliasFano
from flightlab.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    unpack_token_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(1, 200),
)
def test_elias_fano_select_returns_encoded_values(base_values, repeats):
    values = np.repeat(np.array(sorted(base_values), np.uint64), repeats)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert np.array_equal(encoded.select(np.arange(len(values))[::-1]), values[::-1])


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 1_300, 50_000))
    encoded = EliasFano.encode(values)
    assert np.array_equal(encoded.select(np.arange(len(values))), values)
    assert 8 * len(encoded.to_bytes()) / len(values) < math.log2(1_300) + 2.3


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError, match="non-decreasing"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select([2])


@pytest.mark.parametrize(("greatest", "width"), [(65_535, 2), (65_536, 4)])
def test_token_dtype_width_depends_on_max_token_id(greatest, width):
    doc_ids = np.array([-(2**63), 2**63 - 1])
    token_ids = np.array([5, greatest, 2])
    shard = TokenShard(TokenShard.serialize(doc_ids, np.array([1, 2]), token_ids))
    assert shard.ids.itemsize == width and shard[1].tolist() == [greatest, 2]
    assert np.array_equal(shard.doc_ids([0, 1]), doc_ids)


def test_round_trip_over_many_shards(spread_out, encoder, library_ids, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 5 * n) for n in range(40)),
        generate_text(1, 30_000),
    ]
    docs = {(n * 37 % 101 - 50) * 10**15: text for n, text in enumerate(texts)}
    rows = [*docs.items(), *docs.items(), (None, "no id")]
    output_dir = tmp_path / "to 5% [new]"
    write_token_files(
        make_corpus_df(spread_out, rows),
        str(output_dir),
        encoder,
        end_id=2,
        shard_tokens=500,
    )

    token_ids = [[*library_ids(docs[doc_id]), 2] for doc_id in sorted(docs)]
    offsets = accumulate(map(len, token_ids), initial=0)
    actual = collect_sorted_rows(read_token_files(spread_out, str(output_dir)))
    expected = list(zip(sorted(docs), offsets, map(len, token_ids), token_ids))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == expected

    shard_paths = sorted(output_dir.glob("shards/*"))
    assert len(shard_paths) > 10
    with shard_paths[0].open("rb") as file:
        mmap_buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    assert TokenShard(mmap_buffer)[0].tolist() == token_ids[0]
    shard_paths[3].unlink()
    with pytest.raises(PythonException, match=shard_paths[3].name):
        read_token_files(spread_out, str(output_dir)).collect()


def test_writes_empty_corpus_and_rejects_existing_output(spark, encoder, tmp_path):
    write_token_files(
        make_corpus_df(spark, []), str(tmp_path / "out"), encoder, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus_df(spark, []), str(tmp_path / "out"), encoder, end_id=2
        )


def test_query_round_trips_every_document(spark, small_dir, library_ids):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    token_ids = [np.array([*library_ids(text), 2], "<u4") for text in texts]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(queries.token_file_round_trip(spark, small_dir)) == list(
        expected
    )
