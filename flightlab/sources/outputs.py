"""Write-once outputs that let an interrupted job or stream resume.

A table or model is complete once its directory contains a marker file. Completed outputs are
reused and never overwritten. Partial output from an interrupted attempt is renamed and kept.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlab.session import temporary_settings
from flightlab.sources.folders import (
    Location,
    OwnFolder,
    files_fingerprint,
    without_wildcards,
)
from flightlab.sources.tables import create_local_df

_MARKER = "_FINISHED"

# Parquet's default row group size. Each open file buffers a row group in memory until it is full.
ROW_GROUP_BYTES = 128 * 2**20


def concurrent_partition_writers(
    spark: SparkSession, n_folders: int
) -> AbstractContextManager[None]:
    """Temporarily let each task keep a Parquet file open in up to ``n_folders`` partitions.

    This avoids sorting rows by partition. The open files share the memory budget of one row group,
    so a task's memory use stays bounded regardless of how many rows it writes.
    """
    settings = {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": str(n_folders + 1),
        "parquet.block.size": str(ROW_GROUP_BYTES // n_folders),
    }
    return temporary_settings(spark, settings)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_partitions(Location(df.sparkSession, path), [""], df.schema)


def read_partitions(
    root: Location, subpaths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given subpaths of a Parquet table, applying ``schema`` even if there are no rows."""
    if not subpaths:
        return create_local_df(root.spark, [], schema)
    reader = root.spark.read.schema(schema).option("basePath", root.path)
    paths = [without_wildcards((root / subpath).path) for subpath in subpaths]
    return reader.parquet(*paths).select(*schema.names)


def table_fingerprint(df: DataFrame) -> dict:
    """Return the ``files_fingerprint`` of the input files of ``df``, regardless of what it selects."""
    return files_fingerprint(df.sparkSession, map(unquote, df.inputFiles()))


def rows_fingerprint(df: DataFrame) -> dict:
    """Compute a row count and content hash in one scan. Identical rows cancel in pairs in the hash."""
    digest = F.bit_xor(F.xxhash64(*df.columns, *map(F.isnull, df.columns)))
    return df.agg(F.count("*").alias("rows"), digest.alias("digest")).first().asDict()


def read_parquet_table(folder: Location) -> DataFrame:
    """Read a Parquet table. A completed job output uses its recorded schema, even when empty."""
    if _has_completion_marker(folder):
        return read_partitions(folder, [""], _read_recorded_schema(folder))
    return folder.spark.read.parquet(without_wildcards(folder.path))


class JobOutput:
    """The output directory of one batch job, with a subdirectory per stage.

    ``settings`` describe the job's parameters and inputs. They are recorded in the directory, and a
    run with different settings is rejected so that it cannot reuse another job's stages.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings):
        self.folder = Location(spark, folder)
        settings_file = self.folder / "_settings.json"
        settings_json = json.dumps(settings, sort_keys=True, indent=2, default=repr)
        if not settings_file.exists():
            if self.folder.find("[^_]*"):
                raise FileExistsError(f"{folder} holds files that are not this job's")
            settings_file.create_text(settings_json)
        elif settings_file.read_text() != settings_json:
            raise ValueError(f"{folder} was written from other inputs or settings")

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read table ``name``, building and writing it first unless an earlier run completed it."""
        stage_dir = self.folder / name
        if not _has_completion_marker(stage_dir):
            _write_table(build(), stage_dir, partition_by)
        return read_parquet_table(stage_dir)

    def model(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """Load model ``name``, fitting and saving it first unless an earlier run completed it."""
        stage_dir = self.folder / name
        if not _has_completion_marker(stage_dir):
            fit().save(_claim_output_dir(stage_dir).path)
            (stage_dir / _MARKER).create_text("")
        return PipelineModel.load(stage_dir.path)


class BatchStore:
    """Batches with a common schema in ``batch=<id>`` directories, each written once and in order.

    If a ``schema`` is given, the store reads as an empty table until the first batch is written.
    """

    def __init__(self, folder: Location, schema: StructType | str | None = None):
        self.folder = folder
        self._schema = schema

    def numbers(self) -> list[int]:
        """Return the completed batch IDs in order. Only the latest batch can be incomplete."""
        suffixes = [name.removeprefix("batch=") for name in self.folder.find("batch=*")]
        batch_ids = sorted(int(suffix) for suffix in suffixes if suffix.isdigit())
        return batch_ids if not batch_ids or self.has(batch_ids[-1]) else batch_ids[:-1]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is complete."""
        return _has_completion_marker(self._batch(batch_id))

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> OwnFolder:
        """Write the next batch."""
        return _write_table(df, self._batch(batch_id), partition_by)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        if not batch_ids:
            if self._schema is None:
                raise FileNotFoundError(
                    f"nothing has been stored in {self.folder.path}"
                )
            return create_local_df(self.folder.spark, [], self._schema)
        schema = _read_recorded_schema(self._batch(batch_ids[-1]))
        return read_partitions(
            self.folder, [f"batch={batch_id}" for batch_id in batch_ids], schema
        )

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"


class SnapshotStore:
    """A small table that is updated by publishing full, versioned snapshots.

    Readers always see a complete snapshot. Of the snapshots published by this instance, the latest
    ``keep`` are retained.
    """

    def __init__(self, folder: Location, schema: str | None = None, keep: int = 10):
        self._versions = BatchStore(folder, schema)
        self._keep = keep
        self._published: deque[OwnFolder] = deque()

    def latest_version(self) -> int | None:
        """Return the version of the latest complete snapshot, or ``None`` if there is none."""
        return max(self._versions.numbers(), default=None)

    def read(self) -> DataFrame:
        """Read the latest complete snapshot."""
        return self._versions.read(self._versions.numbers()[-1:])

    def publish(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot and remove expired ones."""
        self._published.append(self._versions.write(version, df))
        while len(self._published) > self._keep:
            self._published.popleft().remove()


def _has_completion_marker(folder: Location) -> bool:
    return (folder / _MARKER).exists()


def _claim_output_dir(folder: Location) -> OwnFolder:
    if folder.exists() and not _has_completion_marker(folder):
        parent, _, name = folder.path.rpartition("/")
        folder.move_to(
            Location(folder.spark, f"{parent}/.unfinished-{name}-{uuid.uuid4().hex}")
        )
    return folder.claim()


def _write_table(
    df: DataFrame, folder: Location, partition_by: Sequence[str]
) -> OwnFolder:
    output_dir = _claim_output_dir(folder)
    df.write.partitionBy(*partition_by).parquet(output_dir.path)
    (output_dir / _MARKER).create_text(df.schema.json())
    return output_dir


def _read_recorded_schema(folder: Location) -> StructType:
    return StructType.fromJson(json.loads((folder / _MARKER).read_text()))
