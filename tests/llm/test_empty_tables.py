"""Every query of the package, and the pipeline, over tables without rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakemark.llm import queries


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "labels", "pages", "embeddings"):
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
        rows.where("false").write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    queries.archived_pages, queries.shared_lines_dropped, queries.nearest_vectors, queries.document_secrets,
    queries.document_fingerprints, queries.encoded_documents, queries.source_mix, queries.near_duplicate_groups,
    queries.training_sequences, queries.quality_scores, queries.common_phrases, queries.packed_documents,
    lambda spark, folder: queries.document_proofs(spark.read.parquet(f"{folder}/documents.parquet"), F.col("text")),
    corpus_pipeline.run])
def test_no_rows_in_no_rows_out(spark, empty_tables, query):
    found = query(spark, empty_tables)
    assert found.columns and found.collect() == []
