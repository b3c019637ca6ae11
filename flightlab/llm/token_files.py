"""Store a corpus as binary token id files with Elias-Fano encoded document boundaries.

A folder contains ``shards/*.tok`` and a Parquet ``manifest`` with each shard's start offset in the
corpus. The manifest is written last, so a folder without one is incomplete. Each shard contains a
header, the concatenated token ids, the encoded boundaries, and the encoded document ids.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.arrays import to_binary_array, lengths_to_offsets
from flightlab.llm.elias_fano import EliasFano
from flightlab.llm.encoding import ID_TYPE, Encoder
from flightlab.llm.tables import (
    RangePartitionedOrder,
    map_batches,
    deduplicate_by_id,
    materialize,
    estimate_task_count,
)
from flightlab.sources.folders import Location, without_wildcards

_MAGIC = b"TOKEF001"

# Magic bytes, bytes per token id, encoded boundary size in bytes, token count, first document id.
_HEADER = "<8sIIQq"
_HEADER_BYTES = struct.calcsize(_HEADER)

_SHARDS_PER_TASK = 8
_DOCUMENTS_PER_BATCH = 512
_MANIFEST_SCHEMA = "shard string, first_doc_id long, n_docs long, n_tokens long"


class TokenShard:
    """Random-access reader for one shard, backed by bytes or a memory map."""

    def __init__(self, content: bytes | memoryview):
        view = memoryview(content)
        magic, id_width, boundary_bytes, n_ids, self._first_doc_id = struct.unpack_from(
            _HEADER, view
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        self.ids = np.frombuffer(view, f"<u{id_width}", n_ids, _HEADER_BYTES)
        index = view[_HEADER_BYTES + self.ids.nbytes :]
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index[boundary_bytes:])

    def __len__(self) -> int:
        return self._doc_ids.size

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``."""
        start, end = self.boundaries.select([position, position + 1])
        return self.ids[start:end]

    def doc_ids(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Return the document ids at ``positions``."""
        return self._doc_ids.select(positions).view(np.int64) + self._first_doc_id

    @staticmethod
    def serialize(
        doc_ids: np.ndarray, doc_lengths: np.ndarray, token_ids: np.ndarray
    ) -> bytes:
        """Serialize documents sorted by id, using two bytes per token id if all ids fit."""
        id_width = 2 if token_ids.max(initial=0) < 2**16 else 4
        boundaries = EliasFano.encode(lengths_to_offsets(doc_lengths)).to_bytes()
        doc_id_offsets = EliasFano.encode(
            (doc_ids - doc_ids[0]).view(np.uint64)
        ).to_bytes()
        header = struct.pack(
            _HEADER, _MAGIC, id_width, len(boundaries), len(token_ids), doc_ids[0]
        )
        return b"".join(
            [header, token_ids.astype(f"<u{id_width}").data, boundaries, doc_id_offsets]
        )


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, end_id: int, shard_tokens: int = 2**22
) -> None:
    """Write all documents, each followed by ``end_id``, to a new folder in ``doc_id`` order.

    Tasks write shards of about ``shard_tokens`` tokens through PyArrow's file systems. Each shard
    is published atomically under a deterministic name, so task retries are idempotent. A null or
    empty text is stored as just ``end_id``, and no document spans shards. Documents are first
    deduplicated with ``deduplicate_by_id``.
    """
    folder = Location(docs.sparkSession, path).claim()
    (folder / "shards").create_folder()
    shards_uri = _arrow_uri(folder / "shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(shards_uri)
        shards = _build_shards(batches, encoder, end_id, shard_tokens)
        for shard_index, (doc_ids, doc_lengths, token_ids) in enumerate(shards):
            name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}.tok"
            temp_path = f"{base_path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(TokenShard.serialize(doc_ids, doc_lengths, token_ids))
            fs.move(temp_path, f"{base_path}/{name}")
            entry = {
                "first_doc_id": doc_ids[0],
                "n_docs": len(doc_lengths),
                "n_tokens": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist([{"shard": name, **entry}])

    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = map_batches(sorted_docs, write_shards, _MANIFEST_SCHEMA)
    order = RangePartitionedOrder(materialize(entries, "shards"), [], ["first_doc_id"])
    manifest = order.running_sums(order.rows, {"end": F.col("n_tokens")})
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest.select(*entries.columns, start).write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``."""
    folder = Location(spark, path)
    manifest = spark.read.parquet(without_wildcards((folder / "manifest").path))
    shards_uri = _arrow_uri(folder / "shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{entry['shard']}") as file:
                yield from _iter_document_batches(
                    TokenShard(file.read()), entry["start"]
                )

    n_tasks = estimate_task_count(manifest, manifest.count(), _SHARDS_PER_TASK)
    entries = manifest.select("shard", "start").repartition(n_tasks, "shard")
    return map_batches(
        entries, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _arrow_uri(folder: Location) -> str:
    return folder.folder_uri().replace("s3a://", "s3://")


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each shard.

    A shard ends with the first document that brings it to at least ``shard_tokens`` tokens.
    """
    doc_ids = np.empty(0, np.int64)
    doc_lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, ID_TYPE)
    for batch, batch_token_ids, offsets in encoder.encode_batches(batches, end_id):
        doc_ids = np.append(doc_ids, batch["doc_id"].to_numpy())
        doc_lengths = np.append(doc_lengths, np.diff(offsets))
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= max(shard_tokens, 1):
            offsets = lengths_to_offsets(doc_lengths)
            n_docs = np.searchsorted(offsets[1:], shard_tokens) + 1
            yield doc_ids[:n_docs], doc_lengths[:n_docs], token_ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            doc_lengths = doc_lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if len(doc_ids):
        yield doc_ids, doc_lengths, token_ids


def _iter_document_batches(
    shard: TokenShard, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, len(shard), _DOCUMENTS_PER_BATCH):
        positions = np.arange(
            batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, len(shard)) + 1
        )
        offsets = shard.boundaries.select(positions).astype(np.int64)
        token_ids = shard.ids[offsets[0] : offsets[-1]].astype(ID_TYPE)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(positions[:-1]),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets - offsets[0]),
            }
        )
