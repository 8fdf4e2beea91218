"""Operators against plain-Python versions on small made-up rows, odd ones included."""

import collections
import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakemark.llm import (
    components, line_dedup, mixing, quality, secret_scan, simhash, spot_signatures, vector_search, warc)

BASE = "the quick brown fox jumps over the lazy dog and runs to the old house by the river with a friend " * 8
TEXTS = ["", None, "one", "Shared Line\nown a\n\n", " shared line\t\nown b", "shared line\nshared line", BASE, BASE,
         BASE + "now", "x" * 200_000, "\n\n", "été à la mer\nshared line"]
SCHEMA = "doc_id long, text string, source string, label long, fingerprint string, key string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], 1, "f", "k", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[6], (None, "nameless", None, 1, "f", "k", "own")], SCHEMA).cache()


def test_shared_lines_go(docs):
    rows = docs.collect()
    keys = [[line.strip(" \t\n\x0b\x0c\r").lower() for line in (r.text or "").split("\n")] for r in rows]
    count = collections.Counter(key for own in keys for key in set(own) if key)
    want = sorted("\n".join(line for line, key in zip((r.text or "").split("\n"), own) if not count[key] >= 3)
                  for r, own in zip(rows, keys))
    found = line_dedup.drop_common_lines(docs, min_documents=3).select("doc.*", F.col("kept").alias("new")).collect()
    assert sorted(r.new for r in found) == want
    assert {r.kept for r in found} == {"own"}


def test_near_duplicates(docs):
    def fingerprint(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]).encode() for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(g for p, g in zip(prints, group) if (p ^ own).bit_count() <= 4) for own in prints]
    ids = [min((r.doc_id for r, g in zip(rows, group) if g == own and r.doc_id is not None), default=None) for own in group]
    found = simhash.near_duplicates(docs).collect()
    want = [(r.doc_id, p - (p >> 63 << 64), i) for r, p, i in zip(rows, prints, ids)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted({-1 if i is None else i for i in ids})


def test_unrelated_texts_with_one_id_all_stay(spark):
    other = "a ship left the harbour at dawn with salt and letters for the islands in the north " * 8
    rows = [(1, BASE), (1, other), (2, BASE), (3, other), (None, "no id here"), (None, BASE)]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[0], rows[1], rows[4]]))


def test_close_fingerprints_are_all_found(spark):
    rng = np.random.default_rng(5)
    prints = {int(p) for p in rng.integers(0, 2 ** 63, 40)}
    for p in list(prints):
        prints |= {p ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in (1, 4, 5)}
    signed = [p - (p >> 63 << 64) for p in prints]
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4}
    assert {tuple(r) for r in found} == want


def test_grid_rows_are_not_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(100).withColumnRenamed("id", "print")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("joined", [
    simhash.keep_one_each, simhash.near_duplicates, line_dedup.drop_common_lines,
    lambda docs: components._towards_smallest(docs.selectExpr("doc_id a", "label b"), True)])
def test_tables_that_grow_with_the_documents_are_not_broadcast(docs, capsys, joined):
    joined(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 120)}


def test_mix_meets_its_targets(docs, spark):
    found = mixing.words_taken(docs, [1, 2, 3]).toPandas()
    assert len(found) == docs.count()
    assert (found["taken"] <= 3 * found["size"]).all()
    by_source = found[found["size"] > 0].groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert (abs(by_source["target"] - by_source["taken"]) <= 1).all()
    again = mixing.words_taken(docs.repartition(5), [1, 2, 3]).toPandas()
    assert sorted(found["taken"]) == sorted(again["taken"])
    assert mixing.mixed(docs, [1, 2, 3]).columns == docs.columns
    assert mixing.words_taken(docs.where(F.lit(False)), [1, 2, 3]).count() == 0


def test_mix_tells_swapped_nulls_apart(spark):
    rows = [(9, "b", None), (9, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, mixing.mixed(docs, [1, 2, 3]).collect()), key=str) == sorted(rows, key=str)
    found = {r.size: (r.taken, r.first_slot) for r in mixing.words_taken(docs, [1, 2, 3]).collect()}
    assert found == {1: (1, 0), 0: (0, None)}


def test_archive_round_trip(spark, tmp_path):
    large = "<p>é</p>" * 300
    rows = [(1, "http://a/ b", large), (5, None, large), (3, "u", large), (4, "u", "small"), (6, "u", "small"),
            (7, "u", None), (None, "u", large), (8, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    warc.write_archive(pages, folder, "2025-01-01T00:00:00Z", bundle_bytes=300)
    found = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == large and page_id != 5
        assert (row.record_type, row.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert revisit or bytes(row.payload) == payload


def test_one_record_of_a_bundle():
    bundle = warc.Bundle(frame_bytes=500)
    records = {i: warc.record(i, "u", b"x" * 100 * i, "d", "now") for i in range(9)}
    for page_id, data in records.items():
        bundle.add(page_id, data)
    assert dict(warc.read_bundle(bundle.to_bytes(), {4, 7})) == {4: records[4], 7: records[7]}


def test_best_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(2).tolist()) for i in range(60)] + [(i, [1.0] * 6) for i in range(60, 90)]
    odd = [(100, None), (101, [1.0, None] * 3), (102, [float("nan")] * 6), (103, [float("inf")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    want = [(q, rank + 1, v, -score) for q in whole if q % 10 == 0
            for rank, (score, v) in enumerate(sorted((-int(whole[q] @ whole[v]), v) for v in whole if v != q)[:5])]
    found = vector_search.top_matches(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_matches(table.where("vec_id > 99"), F.col("vec_id") % 10 == 0).count() == 0


def test_secrets(spark):
    # The credentials are made up for this test.
    texts = ["Api_Key: 'abcdef123'", "token=short token=abc", "AKIA" + "ABCDEFGH12345678", "0123456789abcdef01234567",
             "xx kJ8vQ2xLw9ZtR4mBy7NpXc3HsF6d yy", "a-very-long-but-natural-chain-of-words", "1" * 60, None, ""]
    found = [[(s.kind, s.start, s.end) for s in r[0]] for r in spark.createDataFrame(
        [(t,) for t in texts], "text string").select(secret_scan.secrets("text")).collect()]
    assert found[0] == [("assign", 0, 19)] and found[1] == []
    assert ("access", 0, 20) in found[2] and ("hex", 0, 24) in found[3]
    assert [s[0] for s in found[4]] == ["entropy"]
    # The allow list keeps the number out of the entropy spans, not out of a pattern's match.
    assert found[5:] == [[], [("hex", 0, 60)], [], []]


@pytest.mark.parametrize("characters", ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
@pytest.mark.parametrize("length", [24, 32])
def test_random_keys_in_one_letter_case(characters, length):
    # The keys are made up for this test.
    keys = ["".join(row) for row in np.random.default_rng(7).choice(list(characters), (1000, length))]
    found = [[span for span in secret_scan.find_secrets(f"see {key}, yes") if span[1] == 3] for key in keys]
    assert sum(len(spans) == 1 for spans in found) >= 970
    assert all(4 <= start < end <= 4 + length for spans in found for start, _, end in spans)


@pytest.mark.parametrize("text", [
    BASE, "Donaudampfschifffahrtsgesellschaftskapitän", "https://example.org/2024/ten-ways-to-cook-rice",
    "INTERNATIONALIZATION_AND_LOCALIZATION_2", "20240517123000123456789012", "a1" * 40, "x" * 200_000 + "_Y",
    "550e8400-e29b-41d4-a716-446655440000", "antidisestablishmentarianism/floccinaucinihilipilification"])
def test_clean_texts_have_no_random_spans(text):
    assert [span for span in secret_scan.find_secrets(text) if span[1] == 3] == []


def test_spot_signatures(spark, docs):
    rows = docs.select("doc_id", "text", spot_signatures.signatures("text").alias("own")).collect()
    assert len({(r.text or "", tuple(r.own)) for r in rows}) == len({r.text or "" for r in rows})
    follow = {(r.doc_id, r.next_text) for r in spot_signatures.with_next(docs.where("doc_id is not null")).collect()}
    assert follow == {(i, TEXTS[(i + 1) % len(TEXTS)] or "") for i in range(len(TEXTS))} | {(6, BASE)}
    members, pairs = spot_signatures.near_pairs(docs, least=0.8)
    classes = {r.doc_id: r.class_id for r in members.collect()}
    assert classes[7] == 6
    sets = {classes[r.doc_id]: set(r.own) for r in rows}
    want = {(min(a, b), max(a, b)) for a in sets for b in sets if a is not None and b is not None and a != b
            and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {tuple(sorted((r.class_a, r.class_b))) for r in pairs.collect()} == want


def test_quality_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "ka lo mi tu ne".split() for b in "ra so pi du ve".split()]
    rows = [(i, " ".join(rng.choice(words, 40)) if i % 4 else " ".join(w + "!!" for w in rng.choice(words, 40)), int(i % 4 > 0))
            for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.train(texts, texts.where("doc_id < 300").select("doc_id", "quality"), "quality")
    held_out = texts.where("doc_id >= 300").select("quality", quality.scorer(weights)("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held_out]) > 0.95
    no_labels = quality.train(texts, texts.where("false").select("doc_id", "quality"), "quality")
    assert texts.limit(1).select(quality.scorer(no_labels)(F.lit(None).cast("string"))).first()[0] == 0.5
