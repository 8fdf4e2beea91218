"""The operators applied to a folder of source tables.

Every function takes a session and the folder and returns one result table
over the whole input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.llm import (
    line_dedup, manifest, mixing, packing, phrases, pieces, quality, secret_scan, simhash, spot_signatures,
    training_order, vector_search, warc)
from lakemark.session import new_workspace

SOURCE_WEIGHTS = [1, 2, 3]
SEQUENCE_TOKENS = 1023


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """Content of the SentencePiece model."""
    return tokenizer_file("piece_bpe_32k.model", folder)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of all ids, by their CRC-32, is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    weights = quality.train(docs, _table(spark, tables_dir, "labels").where(fold != 1), "quality")
    score = quality.scorer(weights)
    return docs.select("doc_id", (fold == 1).alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents hold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs, min_documents=10, min_chars=1).select(
        "doc.doc_id", F.regexp_count(F.coalesce("doc.text", F.lit("")), F.lit("\n")).cast("long").alias("newlines"),
        F.size("dropped").cast("long").alias("n_dropped"), F.sha2("kept", 256).alias("kept_sha256")) \
        .select("doc_id", (F.col("newlines") + 1).alias("n_lines"), "n_dropped", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", pieces.encoded("text", piece_model()).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the web archive that this query writes."""
    folder = new_workspace(spark, "web-archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), folder, date="2025-01-01T00:00:00Z", min_revisit_bytes=1000)
    return warc.read_archive(spark, folder).drop("payload", "url")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors of every fiftieth vector, by integer inner product."""
    return vector_search.top_matches(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))

    def of_kind(kind: str):
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("found", lambda span: span["kind"] != "entropy")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with those of an edited copy and of the next document.

    The copy has its second half replaced by the start of the next document.
    """
    spots = spot_signatures
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return spots.with_next(_table(spark, tables_dir, "documents")).withColumn("edited", edited) \
        .withColumn("edited_own", spots.signatures("edited")).select(
            "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            spots.as_text("own").alias("fingerprint"), spots.as_text("edited_own").alias("edited_fingerprint"),
            spots.likeness("own", "edited_own").alias("near_edited"), spots.likeness("own", "next_own").alias("near_next"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token sequences of all documents, with their places in the training order's shard files."""
    blocks = training_order.token_blocks(_table(spark, tables_dir, "documents"), pieces.encoder(piece_model()), end_id=2,
                                         part="_metadata.file_path", row="_metadata.row_index")
    return training_order.write_training_order(blocks, new_workspace(spark, "training-shards"), SEQUENCE_TOKENS, key=42, end_id=2)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), min_count=30, top=2000)


def document_proofs(docs: DataFrame, current: Column) -> DataFrame:
    """Every document's place in the dataset's hash tree, and whether its proof holds for its ``current`` text.

    The tree is built from the rows of ``docs``; the check takes only a
    document's values, its proof and the root.
    """
    def leaf(text: str | Column) -> Column:
        return manifest.digest(*map(manifest.field, ("doc_id", "source", "lang", "n_chars", text)))

    rows = docs.select("doc_id", "lang", leaf("text").alias("own"), leaf(current).alias("current"))
    proofs = manifest.manifest(rows, F.col("own"), group="lang", order="doc_id").withColumn("checked", F.col("row.current"))
    return proofs.select("row.doc_id", "leaf", "subroot", "root", manifest.proof_digest("proof").alias("proof_sha256"),
                         manifest.folded("checked", "proof").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 4096 tokens."""
    encode = packing.word_encoder(tokenizer_file("word_bpe_49k.json"))
    pieces_of = packing.packed(_table(spark, tables_dir, "documents"), encode, end_id=2)
    return pieces_of.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                            F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")
