"""Turns a table of documents into token ids for training.

``run(spark, tables_dir)`` applies the stages in order to the documents of a
folder of tables.  Each stage's result is written as Parquet and read again
for the next one, so a lost executor or a restart costs one stage at most.

1. ``quality``: documents that the quality classifier rejects go.
2. ``shared lines``: lines found in at least ten documents go, documents stay.
3. ``near duplicates``: one document of each group of near duplicates stays.
4. ``source mix``: documents are repeated or left out so that the sources
   meet their target weights, and put in the order of the mixing schedule.
5. ``tokens``: every document as SentencePiece ids, with the text they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.llm import line_dedup, mixing, pieces, quality, simhash
from lakemark.llm.queries import SOURCE_WEIGHTS, piece_model
from lakemark.llm.storage import land


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.5, learned from the folder's labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = quality.scorer(quality.train(docs, labels, "quality"))
    return docs.where(score("text") >= 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them hold; ``n_chars`` follows the text."""
    return line_dedup.drop_common_lines(docs, min_documents=10).select("doc.*", "kept") \
        .withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}) \
        .select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four or fewer differing bits."""
    return simhash.keep_one_each(docs, shingle_words=4, max_distance=4)


def sources_mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as a mix with source weights 1, 2, 3 takes them."""
    return mixing.mixed(docs, SOURCE_WEIGHTS)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, token ids and decoded text of every document."""
    coded = docs.select("doc_id", "source", pieces.encoded("text", piece_model()).alias("coded"))
    return coded.select("doc_id", "source", "coded.ids", "coded.decoded")


STAGES = [
    ("quality", good_documents),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", sources_mixed),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages on the folder's ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
