"""Tests that each CLI command reads an input table and writes to a new output directory."""

import pytest
from pyspark.errors import AnalysisException

from flightlab.llm.cli import main
from flightlab.llm.token_files import read_token_files
from flightlab.sources.tables import create_local_df, table_path
from tests.llm.support import unpack_token_ids, generate_text
from tests.support import collect_sorted_rows

# Synthetic documents: a text, an exact duplicate of it, and a license notice.
TEXTS = [generate_text(1, 60), generate_text(1, 60), "Licensed under the MIT License."]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "docs")
    rows = [(n, text, "web", 1) for n, text in enumerate(TEXTS)]
    schema = "doc_id long, text string, source string, quality int"
    create_local_df(spark, rows, schema).write.parquet(path)
    return path


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("command", "options", "column", "expected"),
    [
        ("scan-licenses", [], "licenses", [[], [], ["MIT"]]),
        ("group-texts", ["--max-distance", "0"], "component_id", [0, 0, 2]),
        ("cut-passages", ["--window", "5"], "text", [TEXTS[0], "", TEXTS[2]]),
        ("count-tokens", [], "n_bytes", [len(text.encode()) for text in TEXTS]),
    ],
)
def test_command_writes_one_row_per_document(
    spark, docs, out, command, options, column, expected
):
    main([command, docs, out, *options])
    assert collect_sorted_rows(spark.read.parquet(out), "doc_id", column) == list(
        enumerate(expected)
    )


def test_quality_results_are_written_and_not_overwritten(spark, docs, out):
    main(["judge-quality", docs, docs, out])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["scan-licenses", docs, out])
    assert collect_sorted_rows(spark.read.parquet(out).filter("kept"), "doc_id") == [
        (0,),
        (1,),
    ]


def test_mix_applies_token_budget(spark, docs, out, library_ids):
    main(
        [
            "mix",
            docs,
            out,
            "--budget",
            str(2 * sum(len(library_ids(text)) for text in TEXTS)),
        ]
    )
    assert spark.read.parquet(out).count() == 2 * len(TEXTS)


def test_sequences_and_shards_contain_all_token_ids(spark, docs, out, library_ids):
    main(["pack", docs, f"{out}/sequences", "7"])
    main(["write-tokens", docs, f"{out}/shards", "7"])
    expected = [[*library_ids(text), 7] for text in TEXTS]
    (sequence,) = spark.read.parquet(f"{out}/sequences").collect()
    shard_rows = collect_sorted_rows(
        read_token_files(spark, f"{out}/shards"), "doc_id", "ids"
    )
    assert unpack_token_ids(sequence.ids) == sum(expected, [])
    assert [unpack_token_ids(ids) for _, ids in shard_rows] == expected


@pytest.mark.parametrize(
    ("command", "table", "key"),
    [
        ("group-vectors", "embeddings", "vec_id"),
        ("format-chats", "conversations", "conv_id"),
    ],
)
def test_vector_and_chat_commands_write_one_row_per_key(
    spark, small_dir, out, command, table, key
):
    main([command, table_path(small_dir, table), out])
    keys = collect_sorted_rows(spark.read.parquet(out), key)
    assert keys and len(set(keys)) == len(keys)
