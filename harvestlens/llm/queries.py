"""Jobs that run the LLM operators on the tables in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.llm.chat import format_conversations
from harvestlens.llm.decontamination import flag_contamination
from harvestlens.llm.language import fit_language_model, identify_language
from harvestlens.llm.packing import pack_documents
from harvestlens.llm.quality import judge_quality
from harvestlens.llm.repeats import remove_repeats
from harvestlens.llm.secret_scan import BASE_RULES, find_secret_spans
from harvestlens.llm.simhash import group_near_duplicates
from harvestlens.llm.token_counts import WordPieceAutomaton, count_word_pieces
from harvestlens.llm.token_store import read_token_store, write_token_store
from harvestlens.sources.outputs import Outputs

# Vocabulary file for each job, and the end-of-document token id it appends.
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, keep decision, quality probability and negative votes."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    negative_votes = F.map_keys(F.map_filter("votes", lambda _, vote: vote < 0))
    return judge_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        F.array_join(negative_votes, ",").alias("objections"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to the ``tokens`` store, then read it back and summarise each one."""
    store_path = Outputs(spark, output_dir).path("tokens")
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_corpus_table(spark, data_dir), store_path, tokenizer_path, STORE_END_ID
    )
    tokens_df = read_token_store(spark, store_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = read_corpus_table(spark, data_dir).select(
        "doc_id", find_secret_spans("text").alias("secrets")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and add a checksum of each chunk's token ids."""
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    chunks_df = pack_with_checksums(read_corpus_table(spark, data_dir), tokenizer_dir)
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    automaton = WordPieceAutomaton.from_file(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts = count_word_pieces("text", automaton).alias("counts")
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", counts)
        .select("doc_id", "counts.*")
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as windows of up to 2,048 tokens with loss masks."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and count the items each one matches."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(read_corpus_table(spark, data_dir), benchmark_df)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the language of every document.

    The holdout third is selected by a checksum of the id. Documents with a null id are never
    held out.
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~is_held_out))
    prediction = identify_language("text", model).alias("prediction")
    predictions_df = docs.select("doc_id", is_held_out.alias("held_out"), prediction)
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus from each document."""
    return remove_repeats(read_corpus_table(spark, data_dir))


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        stored_tokens,
        secret_findings,
        packed_pieces,
        document_token_counts,
        chat_windows,
        benchmark_contamination,
        near_duplicate_groups,
        document_languages,
        deduplicated_passages,
    )
}
