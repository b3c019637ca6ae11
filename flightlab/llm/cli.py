"""Run a corpus operator on a Parquet table and write the full result to a new directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlab.commands import build_command_parser, run_command
from flightlab.llm.chat import format_conversations
from flightlab.llm.embedding_dedup import cluster_embeddings
from flightlab.llm.encoding import Encoder, compute_text_lengths
from flightlab.llm.licenses import scan_licenses
from flightlab.llm.mixing import mix_sources
from flightlab.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from flightlab.llm.quality import apply_quality_rules, learn_quality_rules
from flightlab.llm.simhash import cluster_by_simhash
from flightlab.llm.substrings import remove_repeated_passages
from flightlab.llm.token_counts import count_tokens
from flightlab.llm.token_files import write_token_files
from flightlab.sources.outputs import store


class Commands:
    """One subcommand per operator. Required parameters become arguments; the rest, options."""

    def __init__(self, spark: SparkSession):
        self._read = spark.read.parquet

    def judge_quality(self, docs: str, labels: str, output: str) -> DataFrame:
        """Learn quality rules from labels, write per-document results, and show counts by rule."""
        docs_df = self._read(docs)
        rules = learn_quality_rules(docs_df, self._read(labels))
        results_df = store(apply_quality_rules(docs_df, rules), output)
        return results_df.groupBy("kept", "base_failed", "rejected_by").count()

    def scan_licenses(self, docs: str, output: str) -> DataFrame:
        """Write the licenses that each document declares, and count documents by category."""
        return (
            store(scan_licenses(self._read(docs)), output).groupBy("category").count()
        )

    def group_texts(
        self, docs: str, output: str, shingle_words: int = 3, max_distance: int = 2
    ) -> DataFrame:
        """Write each document's SimHash fingerprint and near-duplicate cluster."""
        return store(
            cluster_by_simhash(self._read(docs), shingle_words, max_distance), output
        )

    def group_vectors(
        self, embeddings: str, output: str, threshold: float = 0.98
    ) -> DataFrame:
        """Write each embedding's near-duplicate cluster within its label."""
        return store(cluster_embeddings(self._read(embeddings), threshold), output)

    def cut_passages(self, docs: str, output: str, window: int = 13) -> DataFrame:
        """Remove passages that appear in earlier documents and write the result."""
        docs_df = self._read(docs)
        passthrough_columns = docs_df.drop("doc_id", "text").columns
        return store(
            remove_repeated_passages(docs_df, window, passthrough_columns), output
        )

    def count_tokens(
        self, docs: str, output: str, tokenizer: str | None = None
    ) -> DataFrame:
        """Write per-document byte and token counts, and show the totals."""
        counts = store(count_tokens(self._read(docs), Encoder(tokenizer)), output)
        return counts.groupBy().sum("n_bytes", "n_tokens")

    def mix(
        self,
        docs: str,
        output: str,
        budget: int | None = None,
        target_entropy: float = 0.98,
        max_epochs: float = 4.0,
        tokenizer: str | None = None,
    ) -> DataFrame:
        """Write a sampled mixture of the sources, and show each source's weight and quota."""
        texts = self._read(docs).select("doc_id", "source", "text")
        lengths = compute_text_lengths(texts, Encoder(tokenizer))
        mixture = mix_sources(lengths, budget, target_entropy, max_epochs)
        store(mixture.draws, output)
        return mixture.sources.orderBy("weight", ascending=False)

    def pack(
        self,
        docs: str,
        output: str,
        end_id: int,
        capacity: int = SEQUENCE_TOKENS,
        tokenizer: str | None = None,
    ) -> DataFrame:
        """Write all documents as packed training sequences, with the end token after each one."""
        chunks = pack_documents(self._read(docs), Encoder(tokenizer), capacity, end_id)
        return store(assemble_sequences(chunks), output).drop("ids")

    def write_tokens(
        self, docs: str, output: str, end_id: int, tokenizer: str | None = None
    ) -> None:
        """Write token ids as binary shards, with the end token after each document."""
        write_token_files(self._read(docs), output, Encoder(tokenizer), end_id)

    def format_chats(self, turns: str, output: str) -> DataFrame:
        """Write the deduplicated conversations in ChatML format, with their loss spans."""
        return store(format_conversations(self._read(turns)), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = build_command_parser("flightlab.llm", __doc__, Commands)
    run_command(Commands, **vars(parser.parse_args(argv)))
