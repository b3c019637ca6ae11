"""Five-stage pipeline from raw documents to packed training sequences, persisting each stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels``.
All stages but the last return ``DOCUMENT_COLUMNS``, and all ignore extra columns. Nulls in
``lang``, ``source`` and ``n_chars`` pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.encoding import Encoder, compute_text_lengths
from flightlab.llm.mixing import mix_sources
from flightlab.llm.packing import pack_documents
from flightlab.llm.quality import apply_quality_rules, learn_quality_rules
from flightlab.llm.queries import read_table
from flightlab.llm.simhash import cluster_by_simhash
from flightlab.llm.substrings import remove_repeated_passages
from flightlab.llm.tables import deduplicate_by_id
from flightlab.sources.outputs import JobOutput, table_fingerprint
from flightlab.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, such as null and empty texts.

    Rows with null or duplicate ids are evaluated like any other row.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster. Null and empty texts form one cluster.

    This stage and the next two also drop rows with a null id and deduplicate by id.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    clusters = cluster_by_simhash(docs, shingle_words=3, max_distance=2)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    return docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, and drop documents left with no words.

    ``n_chars`` is recomputed for shortened texts. Null and empty texts are kept unchanged.
    """
    deduped = remove_repeated_passages(docs, keep=DOCUMENT_COLUMNS[2:])
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document sampled by the source mixture, dropping null and empty texts.

    A document that is sampled more than once appears once per draw.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    mixture = mix_sources(
        compute_text_lengths(docs.select("doc_id", "source", "text"), Encoder())
    )
    return docs.join(mixture.draws.select("doc_id").hint("shuffle_hash"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, into sequences of 2,048 token ids."""
    return pack_documents(docs, Encoder()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``; each stage reads the previous stage's Parquet output.

    Outputs are written by stage name under ``output_dir``, by default a new shared directory.
    Rerunning with the same directory and unchanged inputs resumes after the last completed stage.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    inputs = [table_fingerprint(docs), table_fingerprint(labels)]
    output = JobOutput(
        spark, output_dir or new_scratch_path(spark, "corpus"), inputs=inputs
    )
    for name, stage in STAGES:
        docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs
