"""Queries that run each corpus operator on a full table with its production settings.

The data directory contains the ``documents``, ``labels``, ``embeddings`` and ``conversations``
Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.chat import format_conversations
from flightlab.llm.embedding_dedup import cluster_embeddings
from flightlab.llm.encoding import Encoder, compute_text_lengths
from flightlab.llm.licenses import scan_licenses
from flightlab.llm.mixing import mix_sources
from flightlab.llm.packing import pack_documents
from flightlab.llm.quality import apply_quality_rules, learn_quality_rules
from flightlab.llm.simhash import cluster_by_simhash
from flightlab.llm.substrings import remove_repeated_passages
from flightlab.llm.token_counts import count_tokens
from flightlab.llm.token_files import read_token_files, write_token_files
from flightlab.operators.placement import spread
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import table_path

TOKEN_LIMIT = 512
FILE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return pack_documents(_read_documents(spark, data_dir), Encoder()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest document id in its cluster."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return cluster_by_simhash(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(_read_documents(spark, data_dir), Encoder())
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its cluster and whether it is kept."""
    is_kept = (F.col("vec_id") == F.col("component_id")).alias("kept")
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    return clusters.select(
        "vec_id", "n_links", "component_id", is_kept, "audited_recall"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, Encoder(), FILE_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word,
        CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with smoothed source proportions."""
    return mix_sources(
        compute_text_lengths(_read_documents(spark, data_dir, "source"), Encoder())
    ).draws


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's counts and filter result."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(docs.select("doc_id", "text"), rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal conversations as ChatML, with the spans used for training."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
