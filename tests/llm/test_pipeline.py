"""Test the pipeline end to end, and every job on an empty corpus."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from harvestlens.cli import main
from harvestlens.llm import queries
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    count_values,
    words,
)

BENCHMARK_ITEM = " ".join(words(99, 30))


def write_corpus(spark, data_dir, rows) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.withColumn("lang", F.lit("xx")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    turns_df = spark.createDataFrame(
        [], "conv_id bigint, turn bigint, role string, text string"
    )
    turns_df.write.parquet(f"{data_dir}/conversations.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("none"), [])


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = [(n, generate_prose(n, 300)) for n in range(30)]
    # The password is a dummy test value.
    secret, redacted = (
        f"{generate_prose(30, 300)} {value} ok."
        for value in ("passwd=made-up", "[REDACTED]")
    )
    low_quality = " | ".join(words(31, 90))
    duplicate = clean[0][1] + " "
    contaminated = f"{generate_prose(33, 90)} {BENCHMARK_ITEM}."
    dirty = [(31, low_quality), (32, duplicate), (33, contaminated)]
    data_dir = write_corpus(
        spark, tmp_path, [*clean, (30, secret), *dirty, *make_edge_case_documents()]
    )

    reconstructed = []
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        if piece.start == 0:
            reconstructed.append([piece.doc_id])
        reconstructed[-1] += np.frombuffer(piece.ids, "<u4").tolist()

    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    edge_case_prose = {
        (id_, text)
        for id_, text in make_edge_case_documents()
        if (text or "").endswith(".")
    }
    expected = [*clean, (30, redacted), *edge_case_prose]
    assert Counter(map(tuple, reconstructed)) == Counter(
        (id_, *tokenizer.encode(text).ids, queries.PACKING_END_ID)
        for id_, text in expected
    )


def test_each_stage_handles_raw_edge_case_rows(spark, tmp_path):
    # The key and the invalid UTF-8 bytes are synthetic test data.
    data_dir = write_corpus(
        spark, tmp_path, [(1, "key " + "f" * 30), *make_edge_case_documents()]
    )
    docs_df = queries.read_corpus_table(spark, data_dir)
    invalid_utf8 = F.when(F.col("doc_id") == 903, F.lit(b"caf\xe9 \xff").cast("string"))
    docs_df = docs_df.withColumn("text", invalid_utf8.otherwise(F.col("text")))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        result_df.write.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
    redacted_df = spark.read.parquet(f"{tmp_path}/secret_scans").filter(
        "doc_id IN (1, 900, 904)"
    )
    expected = [("key [REDACTED]", 14), (None, None), ("Two WORDS", 9)]
    assert count_values(redacted_df, "text", "n_chars") == Counter(expected)


@pytest.mark.parametrize("job", [*queries.JOBS.values(), corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, no_documents, job):
    result_df = job(spark, no_documents)
    assert result_df.columns[0] in ("doc_id", "conv_id") and result_df.collect() == []


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [(1, "Two words")])
    output_path = f"{tmp_path}/counts"
    options = [
        "--save",
        output_path,
        "--tokenizer-dir",
        queries.resolve_tokenizer_path(""),
    ]
    main(["document_token_counts", data_dir, *options], queries.JOBS)
    assert spark.read.parquet(output_path).collect() == [(1, 2, 2, 0)]
