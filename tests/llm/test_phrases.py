"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from lakemark.llm import phrases

ODD = [None, "", " . ", "\t\t", "x" * 5000, "Ünï Çödé " * 40, "one\vtwo\ftwo one " * 9, "a" * 3000 + " b"]


def _expected(rows, min_count, top):
    counts = {}
    for lang, text in rows:
        lang, own = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", own):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*[words[k:] for k in range(size)]))
    found = []
    for lang, f in counts.items():
        n, scored = sum(v for k, v in f.items() if len(k) == 1), []
        candidates = {k: a for k, a in f.items() if len(k) > 1 and a >= min_count}
        for words, a in candidates.items():
            inside = [b for longer, b in candidates.items() if len(longer) > len(words) and any(
                longer[k:k + len(words)] == words for k in range(len(longer)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (f[words[:k]] + f[words[k:]]), k) for k in range(1, len(words)))
            scored.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top,block", [(2000, 1 << 20), (7, 100)])
def test_matches_a_plain_count(spark, monkeypatch, top, block):
    rng = random.Random(top)
    vocabulary = [f"W{n}" for n in range(12)] + ["new", "york", "city", "hall", "é"]
    rows = [(None, text) for text in ODD]
    for _ in range(250):
        words = []
        while len(words) < 40:
            words += rng.choice([["new", "York", "city"], ["New", "york", "city", "hall"], [rng.choice(vocabulary)]])
        marks = rng.choices([" ", "  ", "\t", ", ", ". ", "\n"], [30, 2, 2, 3, 2, 1], k=len(words))
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + m for w, m in zip(words, marks))))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "WORDS_PER_SHARD", block)
    monkeypatch.setattr(phrases, "HOT_SHARE", 50)
    got = phrases.collocations(docs, min_count=30, top=top)
    want = _expected(rows, 30, top)
    assert len(want) > 7 and sorted(map(tuple, got.collect())) == want


def test_blocks_cut_anywhere_give_the_same_stripes(monkeypatch):
    import pyarrow as pa
    rng = random.Random(1)
    text = "".join(rng.choices("ab ,", k=4000))
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "de"]), pa.array([text, text[:999]])], names=["lang", "text"])
    found = []
    for block, words in ((1 << 20, 1 << 20), (16, 50)):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
        monkeypatch.setattr(phrases, "WORDS_AT_ONCE", words)
        counts = Counter()
        every = phrases.np.full(1 << phrases.BITS - 3, 255, phrases.np.uint8)
        for rows in phrases._stripes(2, every, {}, 5)([batch]):
            for row in rows.to_pylist():
                entries = iter(zip(row["next"], row["n"]))
                for first, second, size in zip(row["w1"], row["w2"], row["size"]):
                    for _ in range(size):
                        after, n = next(entries)
                        counts[first, second, after] += n
        found.append(counts)
    assert found[0] == found[1] and len(found[0]) > 10
