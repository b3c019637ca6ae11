"""Read CSV files as a DataFrame of numbered lines, each with the header of its source file.

Column order varies between flight extracts, but Spark's CSV reader applies a single schema to all
files. These readers return the following columns for every line:

``file_name``, ``line_no``, ``line_text``
    The source file, the line number, and the text without its line terminator.
``is_header``
    Whether it is the first line of its file.
``header_text``, ``header_names``
    The file's first line, and its fields if it is valid CSV. Empty and duplicate names are null.
``date_position``, ``positions``
    The zero-based header index of ``FL_DATE`` and of each ``wanted`` column, or -1 if missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.functions.csv_text import (
    split_fields,
    unescape_quotes,
    strip_byte_order_mark,
)
from flightlab.operators.placement import (
    fit_broadcast_threshold,
    broadcast_if_small,
    spread,
)
from flightlab.schema import FLIGHT_COLUMNS, require_columns
from flightlab.sources.folders import (
    Location,
    files_fingerprint,
    is_hidden,
    without_wildcards,
)
from flightlab.sources.scratch import materialize, materialize_to_parquet

CSV_SUFFIX = ".csv"
FLIGHT_HEADER = tuple(name.upper() for name in FLIGHT_COLUMNS)

# Files up to this size are processed by one task. Larger files are distributed in blocks of lines.
WHOLE_FILE_BYTES = 16 * 2**20
BLOCK_LINES = 10_000

_SEARCH = {"recursiveFileLookup": True, "pathGlobFilter": f"*{CSV_SUFFIX}"}


def read_lines(
    spark: SparkSession, location: str, wanted: Sequence[str] = FLIGHT_HEADER
) -> DataFrame:
    """Read the lines of the CSV files at ``location``, which may be any of:

    * a directory or bucket prefix such as ``s3a://...``, searched recursively for ``.csv`` files
      (files Spark cannot open, such as ``_a.csv`` or ``.a.csv``, raise an error that lists them);
    * a single ``.csv`` file;
    * a ``.parquet`` archive of whole objects (see ``object_lines``) or of numbered lines (see
      ``attach_headers``).
    """
    if _is_archive(location):
        archive = spark.read.parquet(location)
        unpack = object_lines if "body" in archive.columns else attach_headers
        return unpack(archive, wanted)
    return read_file_lines(spark, location, wanted=wanted)


def read_new_lines(spark: SparkSession, location: str, known: DataFrame) -> DataFrame:
    """Like ``read_lines``, but skip files whose ``file_name`` is in the stored table ``known``.

    For a directory, known files are never opened. The remaining paths are collected to the driver
    and passed to the reader, which would hold the full directory listing anyway.
    """
    if _is_archive(location):
        return read_lines(spark, location).join(
            broadcast_if_small(known), "file_name", "left_anti"
        )
    roots = [without_wildcards(path) for path in _list_input_paths(spark, location)]
    listing = spark.read.options(**_SEARCH).load(roots, "binaryFile")
    files = listing.select("path", _relative_file_path(Location(spark, location)))
    new_files = files.join(known, "file_name", "left_anti")
    return read_file_lines(spark, location, [file.path for file in new_files.collect()])


def source_fingerprint(spark: SparkSession, location: str) -> dict:
    """Return the location and the ``files_fingerprint`` of the input paths for ``read_lines``."""
    return {
        "path": location,
        **files_fingerprint(spark, _list_input_paths(spark, location)),
    }


def object_lines(
    objects: DataFrame, wanted: Sequence[str] = FLIGHT_HEADER
) -> DataFrame:
    """Split the ``.csv`` objects in a table of ``object_id``, ``object_key``, ``body`` into lines.

    The key is used as the file name and ``object_id`` is preserved. A single scan splits the
    objects into blocks of lines, which are rebalanced across partitions for parsing.
    """
    require_columns(objects, ("object_id", "object_key", "body"))
    files = objects.filter(F.col("object_key").endswith(CSV_SUFFIX)).select(
        "object_id", F.col("object_key").alias("file_name"), "body"
    )
    return _explode_blocks(
        _split_blocks(_files_to_blocks(files)).hint("rebalance"), wanted
    )


def read_file_lines(
    spark: SparkSession,
    location: str,
    paths: Sequence[str] | None = None,
    wanted: Sequence[str] = FLIGHT_HEADER,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the lines of all ``.csv`` files under ``location``, or only of the given ``paths``.

    ``file_name`` is the path relative to ``location``. Small files are read whole, with no shuffle;
    large files are read in parallel as input splits.
    """
    read_options = _SEARCH if paths is None else {}
    input_paths = list(
        map(
            without_wildcards,
            _list_input_paths(spark, location) if paths is None else paths,
        )
    )
    name = _relative_file_path(Location(spark, location))
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    files = spark.read.options(**read_options).load(input_paths, "binaryFile")
    small_files = files.filter(~is_large).select(name, F.col("content").alias("body"))
    lines = _explode_blocks(_files_to_blocks(small_files), wanted)
    if files.filter(is_large).isEmpty():
        return lines
    large_file_lines = (
        spark.read.options(**read_options)
        .text(input_paths, lineSep="\n")
        .filter(is_large)
    )
    return lines.unionByName(
        attach_headers(_number_split_lines(large_file_lines, name), wanted)
    )


def attach_headers(
    lines: DataFrame, wanted: Sequence[str] = FLIGHT_HEADER
) -> DataFrame:
    """Join each line to its file's header, given ``file_name``, ``line_no`` and ``line_text``.

    The header is the line with the lowest number. Files usually share a few distinct headers, so
    those and a small row per file are broadcast to avoid shuffling the text. If they are too large
    to broadcast, they are joined on blocks of consecutive lines, so a huge file is not a hot key.
    """
    require_columns(lines, ("file_name", "line_no", "line_text"))
    lines = lines.select("file_name", "line_no", "line_text")
    headers = materialize(
        _extract_headers(lines).withColumn("layout", F.sha2("header_text", 256))
    )
    files = headers.drop("header_text")
    layouts = _parse_header(headers.select("layout", "header_text").distinct(), wanted)
    if fit_broadcast_threshold(files, layouts):
        with_file_info = spread(lines).join(F.broadcast(files), "file_name")
        with_headers = with_file_info.join(F.broadcast(layouts), "layout")
    else:
        join_keys = ["file_name", "block"]
        with_block = lines.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
        block_headers = (
            with_block.select(*join_keys).distinct().join(headers, "file_name")
        )
        with_headers = with_block.join(_parse_header(block_headers, wanted), join_keys)
    is_header = F.col("line_no") == F.col("header_no")
    return with_headers.withColumn("is_header", is_header).drop(
        "block", "layout", "header_no"
    )


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _list_input_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the location plus the CSV files in hidden subdirectories, which Spark would skip."""
    root = Location(spark, location)
    hidden_paths = [] if _is_archive(location) else root.find_hidden(f"*{CSV_SUFFIX}")
    # Writers stage uncommitted task output in directories named _temporary.
    invalid_paths = [
        path
        for path in hidden_paths
        if is_hidden(path.split("/")[-1]) or "_temporary" in path.split("/")
    ]
    if invalid_paths:
        raise ValueError(
            f"{location} has hidden or unfinished CSV files: {', '.join(invalid_paths)}"
        )
    return [location, *((root / path).path for path in hidden_paths)]


def _extract_headers(lines: DataFrame) -> DataFrame:
    # Headers are normally on line 1, so this upper bound lets the scan skip nearly all of the text.
    header_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    max_header_line_no = header_line_nos.agg(F.max("line_no")).first()[0]
    return (
        lines.filter(F.col("line_no") <= F.lit(max_header_line_no))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            strip_byte_order_mark(F.min_by("line_text", "line_no")).alias(
                "header_text"
            ),
        )
    )


def _parse_header(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    def index_of(name: Column | str) -> Column:
        return (F.array_position("all_names", name) - 1).cast("int")

    def keep_first_occurrence(name: Column, index: Column) -> Column:
        return F.when((name != "") & (index_of(name) == index), name)

    header_columns = {
        "header_names": F.transform("all_names", keep_first_occurrence),
        "date_position": index_of("FL_DATE"),
        "positions": F.transform(F.lit(list(wanted)).cast("array<string>"), index_of),
    }
    all_names = F.transform(split_fields(F.col("header_text")), unescape_quotes)
    return (
        df.withColumn("all_names", all_names)
        .withColumns(header_columns)
        .drop("all_names")
    )


def _files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert each non-empty ``body`` to a single block of ``lines`` with its header."""
    text = strip_byte_order_mark(F.make_valid_utf8(F.col("body").cast("string")))
    raw_lines = F.col("pieces")
    has_trailing_newline = (
        (F.element_at(raw_lines, -1) == "") & (F.size(raw_lines) > 1)
    ).cast("int")
    return (
        files.filter(F.octet_length("body") > 0)
        .withColumn("pieces", F.split(text, r"\r?\n"))
        .withColumns(
            {
                "header_text": raw_lines[0],
                "lines_before": F.lit(0).cast("bigint"),
                "lines": F.slice(
                    raw_lines, 1, F.size(raw_lines) - has_trailing_newline
                ),
            }
        )
        .drop("body", "pieces")
    )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    start_offsets = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(BLOCK_LINES))
    sub_blocks = F.transform(
        start_offsets,
        lambda start: F.struct(
            start.cast("bigint").alias("lines_before"),
            F.slice("lines", start + 1, BLOCK_LINES).alias("lines"),
        ),
    )
    return blocks.select(
        *blocks.drop("lines_before", "lines").columns, F.inline_outer(sub_blocks)
    )


def _explode_blocks(blocks: DataFrame, wanted: Sequence[str]) -> DataFrame:
    # Blocks are never empty. posexplode_outer avoids an inferred filter that re-splits the text.
    return (
        _parse_header(blocks, wanted)
        .select("*", F.posexplode_outer("lines").alias("offset", "line_text"))
        .withColumn("line_no", F.col("lines_before") + F.col("offset") + 1)
        .withColumn("is_header", F.col("line_no") == 1)
        .drop("lines", "lines_before", "offset")
    )


def _relative_file_path(location: Location) -> Column:
    """Return the scanned file's path relative to ``location``, with URI escapes decoded."""
    depth = len([part for part in location.folder_uri().split("/") if part])
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _number_split_lines(text: DataFrame, name: Column) -> DataFrame:
    """Number the lines of files read in splits, offset by the line count of earlier splits."""
    # Row IDs are consecutive within a split but not stable across scans, so materialize the scan.
    scanned = materialize_to_parquet(
        text.select(
            name,
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value"),
        ),
        "csv-lines",
    )
    n_lines = F.count("*")
    lines_before = (
        F.sum(n_lines).over(Window.partitionBy("file_name").orderBy("split")) - n_lines
    )
    split_offsets = scanned.groupBy("file_name", "split").agg(
        (lines_before + 1 - F.min("row_id")).alias("shift")
    )
    line = F.make_valid_utf8("value")
    without_trailing_cr = F.when(
        F.col("value").endswith("\r"), F.left(line, F.length(line) - 1)
    )
    return scanned.join(
        broadcast_if_small(materialize(split_offsets)), ["file_name", "split"]
    ).select(
        "file_name",
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        without_trailing_cr.otherwise(line).alias("line_text"),
    )
