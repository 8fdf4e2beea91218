import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakemark.llm import pieces, training_order

TEXTS = ["a plain text", "", None, " ", "  two  spaces ", "tab\tand\nline ", "▁ mark", "x" * 5000, "naïve 😀 日本語", "\x00 zero",
         "a plain text", "trailing "]


@pytest.fixture(scope="module")
def model():
    """Content of the SentencePiece model in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_same_ids_and_text_as_the_library(docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in docs.select("text", pieces.encoded("text", model).alias("coded")).collect():
        want = library.encode(row.text or "")
        assert (row.coded.ids, row.coded.decoded) == (want, library.decode(want))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 4097])
def test_permutation_is_one(size):
    slots = training_order.permuted(np.arange(size), size, key=7)
    assert sorted(slots) == list(range(size))
    assert size < 64 or (slots != training_order.permuted(np.arange(size), size, key=8)).any()


def _placed(docs, model, folder, length=16, part="part", row="row"):
    blocks = training_order.token_blocks(docs, pieces.encoder(model), 2, part, row)
    return training_order.write_training_order(blocks, folder, length, key=1, end_id=2, sequences_per_shard=10)


def _stream(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [library.encode(t or "") + [2] for t in texts]
    return sum(tokens, []), [at for at, own in enumerate(tokens) for _ in own]


def test_shards_hold_the_stream_in_training_order(spark, docs, model, tmp_path):
    length, (stream, owners) = 16, _stream(model, TEXTS)
    docs = docs.withColumns({"part": F.lit("a"), "row": F.col("doc_id")})
    size = -(-len(stream) // length)
    slots = training_order.permuted(np.arange(size), size, key=1)
    for cuts in (1, 3):
        folder = str(tmp_path / f"shards{cuts}")
        placed = {r.slot: r for r in _placed(docs.repartitionByRange(cuts, "row").sortWithinPartitions("row"), model, folder).collect()}
        read = {r.slot: r.tokens for r in training_order.read_from(spark, folder, length, sequences_per_shard=10).collect()}
        assert sorted(placed) == sorted(read) == list(range(size))
        for number, slot in enumerate(slots.tolist()):
            want = stream[number * length:(number + 1) * length]
            assert read[slot] == want + [2] * (length - len(want)) and placed[slot].n_tokens == len(want)
            assert placed[slot].doc_ids == sorted(set(owners[number * length:(number + 1) * length]))
            assert (placed[slot].shard, placed[slot].offset) == (slot // 10, slot % 10 * (2 * length + 2))
    later = training_order.read_from(spark, folder, length, first_slot=13, sequences_per_shard=10)
    assert sorted(r.slot for r in later.select("slot").collect()) == list(range(13, size))


def test_order_does_not_depend_on_file_splits(spark, docs, model, tmp_path):
    folder = str(tmp_path / "docs")
    many = docs.crossJoin(spark.range(80)).select((F.col("id") * 100 + F.col("doc_id")).alias("doc_id"), "text") \
        .withColumn("text", F.concat("text", F.sha2(F.col("doc_id").cast("string"), 512)))
    many.repartition(2, "doc_id").write.option("parquet.block.size", 4096).option("parquet.page.size", 512).parquet(folder)
    found = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            read = spark.read.parquet(folder)
            found.append((read.rdd.getNumPartitions(), sorted(map(tuple, _placed(
                read, model, str(tmp_path / size), part="_metadata.file_path", row="_metadata.row_index").collect()))))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0][0] < found[1][0] and found[0][1] == found[1][1]


def test_large_ids_are_refused(docs, tmp_path):
    def encode(texts):
        return np.full(len(texts), 70000), np.ones(len(texts), np.int64)
    blocks = training_order.token_blocks(docs, encode, 2, F.lit("a"), "doc_id")
    with pytest.raises(Exception, match="70000 does not fit"):
        training_order.write_training_order(blocks, str(tmp_path / "large"), 16, key=1, end_id=2)


def test_empty_table(docs, model, tmp_path):
    none = docs.where(F.lit(False))
    assert none.select(pieces.encoded("text", model)).count() == 0
    assert _placed(none, model, str(tmp_path / "none"), part=F.lit("a"), row="doc_id").count() == 0
