"""A plain Parquet table partitioned by year and month, with partition overwrite and file-level upsert.

Overwriting in place would lose rows if a job were interrupted before writing them back. New files
are therefore written to a staging directory that Parquet readers ignore, and then committed by
renaming. The files they replace are archived under ``_replaced``, which readers also ignore.
"""

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlab.operators.placement import broadcast_if_small, filter_by_keys
from flightlab.schema import HISTORY_SCHEMA
from flightlab.session import temporary_settings
from flightlab.sources.folders import Location
from flightlab.sources.outputs import read_partitions, concurrent_partition_writers
from flightlab.sources.scratch import materialize_to_parquet

MONTH_COLUMNS = ("year", "month")

# Updating a row rewrites its whole file, which is about 20 MB at this row count.
ROWS_PER_FILE = 1_000_000

# A file below this size is compacted with its partition's new rows when it is rewritten.
SMALL_FILE_BYTES = 2**18

# The same threshold in rows, at about 20 bytes each, for files that have not been written yet.
SMALL_FILE_ROWS = SMALL_FILE_BYTES // 20

# Rows are written without a shuffle if no task spans more than this many months, and at most this
# fraction of the rows would land in small files, which are rewritten during compaction.
MAX_OPEN_MONTHS = 32
MAX_STRAY_SHARE = 0.2

# Files are rewritten in batches of at most this many updated keys, few enough to broadcast.
KEYS_PER_REWRITE = 2_000_000

# Concurrent writers keep one file open per month, so a task does not have to sort by partition.
_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Limit task memory when writing without a shuffle. Each task reads a small split of a single file
# rather than similarly sized files from unrelated months. Parquet pages are small because each
# open file buffers one page per column.
_LIGHT_TASKS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "8m",
    "parquet.page.size": str(2**14),
}


def by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by month to write few files per partition while splitting skewed months across tasks."""
    return rows.hint("rebalance", *MONTH_COLUMNS)


class MonthlyTable:
    """The month-partitioned flights table in ``folder``. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType = HISTORY_SCHEMA,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.folder = Location(spark, folder)
        self.schema = schema
        self._rows_per_file = rows_per_file
        self._staged = self.folder / "_staged"
        self._outdated = self._staged / "_OUTDATED"

    def is_empty(self) -> bool:
        """Return whether no rows have ever been written."""
        return not self.folder.find("year=*")

    def read(self) -> DataFrame:
        """Read all rows, with columns in schema order."""
        return self._read([] if self.is_empty() else [""])

    def read_year(self, year: int) -> DataFrame:
        """Read one year without listing the files of other years."""
        return self._read(self.folder.find(f"year={year}"))

    def write_months(self, rows: DataFrame) -> None:
        """Overwrite the month partitions present in ``rows``.

        Input that is already clustered by month is not shuffled and keeps its order. Checking this
        takes an extra scan of year and month, so materialize expensive inputs first.
        """
        self.settle()
        if self._rows_per_file >= SMALL_FILE_ROWS and _is_clustered_by_month(rows):
            self._stage_where_read(rows.select(*self.schema.names))
        else:
            self._stage(rows)
        staged_partitions = set(self._staged.find("year=*/month=*"))
        existing_files = self.folder.find("year=*/month=*/*.parquet")
        self._swap(
            file
            for file in existing_files
            if file.rpartition("/")[0] in staged_partitions
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which should already be materialized, by ``flight_id``.

        Only files that contain a matching key are read in full and rewritten. Unless those files
        are small, their unchanged rows are copied without a shuffle or sort.
        """
        self.settle()
        if self.is_empty():
            self.write_months(rows)
            return
        matched_df = self._locate(rows)
        file_stats = sorted(
            matched_df.groupBy("file", "size")
            .agg(F.count("*").alias("n_keys"))
            .collect()
        )
        small_files = [
            stats.file for stats in file_stats if stats.size < SMALL_FILE_BYTES
        ]
        self._stage(
            self._unchanged(small_files, matched_df).unionByName(
                rows.select(*self.schema.names)
            )
        )
        with temporary_settings(self.folder.spark, _WITHOUT_SORTING):
            for batch in _batch_files(
                stats for stats in file_stats if stats.size >= SMALL_FILE_BYTES
            ):
                self._write(self._unchanged(batch, matched_df), self._staged, "append")
        self._swap(stats.file for stats in file_stats)

    def settle(self) -> None:
        """Complete a pending commit, or archive the files left by an interrupted staging write."""
        if self._outdated.exists():
            for file in self._outdated.read_text().splitlines():
                if (self.folder / file).exists():
                    (self.folder / file).move_to(
                        self._staged / f"old,{file.replace('/', ',')}"
                    )
            for year_dir in self._staged.find("year=*"):
                _move_or_merge_dir(self._staged / year_dir, self.folder / year_dir)
        if self._staged.exists():
            (self.folder / "_replaced").create_folder()
            self._staged.move_to(self.folder / "_replaced" / uuid.uuid4().hex)

    def _read(self, subpaths: list[str]) -> DataFrame:
        if self._outdated.exists():
            raise RuntimeError(
                f"{self.folder.path} is being changed; after a stop, settle it"
            )
        return read_partitions(self.folder, subpaths, self.schema)

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Return the existing keys that match ``rows``, each with its ``file`` and file ``size``."""
        file_col = F.substring_index("_metadata.file_path", "/", -3).alias("file")
        locations_df = self.read().select(
            "flight_id", file_col, F.col("_metadata.file_size").alias("size")
        )
        return materialize_to_parquet(
            filter_by_keys(locations_df, rows, "flight_id"), "replaced"
        )

    def _unchanged(self, files: list[str], matched_df: DataFrame) -> DataFrame:
        keys_df = matched_df.filter(F.col("file").isin(files)).select("flight_id")
        return self._read(files).join(
            broadcast_if_small(keys_df), "flight_id", "left_anti"
        )

    def _stage(self, rows: DataFrame, mode: str = "error") -> None:
        rebalanced_df = by_month(rows.select(*self.schema.names))
        self._write(
            rebalanced_df.sortWithinPartitions(*MONTH_COLUMNS, "flight_id"),
            self._staged,
            mode,
        )

    def _stage_where_read(self, rows: DataFrame) -> None:
        """Stage ``rows`` without a shuffle, then compact the resulting small files."""
        spark = rows.sparkSession
        temp_dir = (self._staged / "drafts").claim()
        with temporary_settings(spark, _LIGHT_TASKS), concurrent_partition_writers(
            spark, MAX_OPEN_MONTHS
        ):
            self._write(rows, temp_dir, "error")
        for file in temp_dir.find_large("year=*/month=*/*.parquet", SMALL_FILE_BYTES):
            (self._staged / file.rpartition("/")[0]).create_folder()
            (temp_dir / file).move_to(self._staged / file)
        self._stage(read_partitions(temp_dir, [""], rows.schema), "append")
        temp_dir.remove()

    def _write(self, rows: DataFrame, folder: Location, mode: str) -> None:
        writer = rows.select(*self.schema.names).write.mode(mode)
        writer.option("maxRecordsPerFile", self._rows_per_file)
        writer.partitionBy(*MONTH_COLUMNS).parquet(folder.path)

    def _swap(self, outdated_files: Iterable[str]) -> None:
        self._outdated.create_text("\n".join(outdated_files))
        self.settle()


def _is_clustered_by_month(rows: DataFrame) -> bool:
    """Return whether writing ``rows`` without a shuffle would produce few, mostly large files."""
    n_rows = F.col("count")
    file_counts_df = rows.groupBy(
        F.spark_partition_id().alias("task"), *MONTH_COLUMNS
    ).count()
    task_stats_df = file_counts_df.groupBy("task").agg(
        F.count("*").alias("n_months"),
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(n_rows < SMALL_FILE_ROWS, n_rows).otherwise(0)).alias("n_strays"),
    )
    within_month_limit = F.max("n_months") <= MAX_OPEN_MONTHS
    within_small_file_limit = F.sum("n_strays") <= MAX_STRAY_SHARE * F.sum("n_rows")
    with temporary_settings(rows.sparkSession, _LIGHT_TASKS):
        return bool(
            task_stats_df.agg(within_month_limit & within_small_file_limit).first()[0]
        )


def _batch_files(file_stats: Iterable[Row]) -> Iterator[list[str]]:
    batch, n_keys = [], 0
    for stats in file_stats:
        if batch and n_keys + stats.n_keys > KEYS_PER_REWRITE:
            yield batch
            batch, n_keys = [], 0
        batch.append(stats.file)
        n_keys += stats.n_keys
    if batch:
        yield batch


def _move_or_merge_dir(source: Location, target: Location) -> None:
    """Rename ``source`` to ``target``, or merge it recursively if ``target`` already exists."""
    if target.exists():
        for name in source.find():
            _move_or_merge_dir(source / name, target / name)
    else:
        source.move_to(target)
