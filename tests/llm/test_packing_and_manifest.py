"""Packed sequences and hash trees against plain-Python versions, on small made-up documents."""

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from lakemark.llm import packing, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "\n\n", "It's  they'LL\tdon't ?! ...", "a<|endoftext|>b", "é é ́x \xa0ΑΣ Σ\x1cq 12345", "word " * 9000]


def _documents(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def _made_up(count, seed):
    rng = random.Random(seed)
    words = ["Tree", "hash", "the", "of", "Zürich", "x7", "running,", "end."]
    rows = []
    for at in range(count):
        text = ODD_TEXTS[at] if at < len(ODD_TEXTS) else " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 700, 2500])))
        rows.append((at * 3 - 5, text, rng.choice(["en", "en", "en", "de", None, "zz"]), rng.choice(["web", None]),
                     None if text is None else len(text)))
    return rows


def _proofs(spark, folder, rows):
    """Proofs of documents some of whose texts were deliberately changed after the tree was built."""
    docs = spark.read.parquet(f"{_documents(spark, folder, rows)}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return queries.document_proofs(docs, F.when(changed, lower).otherwise(F.col("text")))


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, paths):
    """Root over (hash, members) nodes; every member's path gets (left, right) for each level."""
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for place, (_, members) in enumerate(run):
                for member in members:
                    paths[member].append(("".join(h for h, _ in run[:place]), "".join(h for h, _ in run[place + 1:])))
            above.append((_hash(*[h for h, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0]


def _expected_manifest(rows):
    def leaf(row, text):
        values = (row[0], row[3], row[2], row[4], text)
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    leaves = {row[0]: leaf(row, row[1]) for row in rows}
    paths, tops = {key: [] for key in leaves}, []
    for lang in sorted({row[2] for row in rows}, key=lambda v: (v is not None, v or "")):
        own = sorted(row[0] for row in rows if row[2] == lang)
        tops.append(_tree([(leaves[key], [key]) for key in own], paths))
    subroot = {key: top for top, members in tops for key in members}
    root = _tree(tops, paths)[0]
    found = []
    for row in rows:
        key, text = row[0], row[1]
        node = leaves[key]
        if zlib.crc32(str(key).encode()) % 3 == 0 and text is not None:
            node = leaf(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        for left, right in paths[key]:
            node = _hash(left, node, right)
        proof = _hash(*[left + right for left, right in paths[key]])
        found.append((key, leaves[key], subroot[key], root, proof, node, node == root))
    return sorted(found)


@pytest.mark.parametrize("count", [1, 9, 150])
def test_manifest_matches_a_plain_tree(spark, tmp_path, count):
    rows = _made_up(count, seed=count)
    got = _proofs(spark, tmp_path, rows)
    assert sorted(map(tuple, got.collect())) == _expected_manifest(rows)


def test_many_groups_have_a_tree_of_their_own(spark, tmp_path):
    rows = [(n, "Same text", f"g{n % 30}", None, 9) for n in range(70)]
    got = _proofs(spark, tmp_path, rows)
    assert sorted(map(tuple, got.collect())) == _expected_manifest(rows)


def test_manifest_keeps_repeated_rows(spark, tmp_path):
    rows = [(1, "a", "en", None, 1)] * 3 + [(None, "B", None, None, None)]
    got = _proofs(spark, tmp_path, rows).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True)] + [(1, True)] * 3


def test_packed_pieces_hold_every_id_once(spark, tmp_path):
    rows = _made_up(120, seed=5)
    got = queries.packed_documents(spark, _documents(spark, tmp_path, rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2] for row in rows}
    pieces, sequences = {}, {}
    for r in got:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and len(own) == r.length > 0
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context, r.step_id))
    for doc, own in pieces.items():
        assert sum(n for _, n in own) == len(ids[doc])
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:] + [(len(ids[doc]), 0)]))
    assert set(pieces) == set(ids)
    for own in sequences.values():
        ends = [0] + [offset + length for offset, length, _, _ in sorted(own)]
        assert [offset for offset, *_ in sorted(own)] == ends[:-1]
        assert ends[-1] == own[0][2] <= 4096 and ends[-1] & ends[-1] - 1 == 0
        assert len({step for *_, step in own}) == 1


def test_steps_carry_even_work():
    rng = random.Random(3)
    windows = []
    for _ in range(64):
        cuts = sorted({0, 1024, *rng.sample(range(1, 1024), rng.randint(0, 12))})
        windows.append([packing.Piece(None, 0, 0, range(b - a)) for a, b in zip(cuts, cuts[1:])])
    groups = packing.step_groups(windows, 8)
    work = [sum(len(p.ids) ** 2 for window in group for p in window) for group in groups]
    assert [len(group) for group in groups] == [8] * 8 and max(work) < 1.25 * min(work)
