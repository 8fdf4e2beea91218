"""Quality classifier: logistic regression on hashed word n-grams.

Tokens are runs of word characters and runs of other visible characters, in
lower case.  Single tokens and neighbouring pairs are hashed into a fixed
number of weights; a pair of equal tokens counts as one shared "repeat"
feature whatever the token is.  Training uses follow-the-regularised-leader
updates (per-coordinate step sizes, L1 and L2 terms) on a bounded sample of
the labelled rows; scoring is a sparse dot product per document and runs over
all documents without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemark.llm.storage import text_or_empty

TOKEN = re.compile(rb"[0-9a-z_\x80-\xff]+|[^\s0-9a-z_\x80-\xff]+")
REPEAT = np.uint32(0x5BD1E995)


def features(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a text and their counts, scaled to length 1.

    The number after the last hashed one is a constant feature, so an empty
    text has a defined score too.
    """
    tokens = TOKEN.findall(text.lower().encode("utf-8", "replace"))
    words = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
    pairs = np.where(words[1:] == words[:-1], REPEAT,
                     words[:-1] * np.uint32(0x9E3779B1) + words[1:] * np.uint32(0x85EBCA77))
    slots = np.concatenate([words, pairs]) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - bits)
    index, count = np.unique(slots, return_counts=True)
    value = count / max(np.sqrt(np.square(count, dtype=np.float64).sum()), 1.0)
    return np.append(index, 1 << bits), np.append(value, 1.0)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, float]], bits: int, passes: int = 3,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.1) -> np.ndarray:
    """Weights after FTRL-proximal updates over ``rows`` (index, value, label), in their order."""
    z = np.zeros((1 << bits) + 1)
    n = np.zeros((1 << bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        lead = z[at]
        return np.where(np.abs(lead) <= l1, 0.0,
                        (np.sign(lead) * l1 - lead) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for index, value, label in rows:
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            squares = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(squares) - np.sqrt(n[index])) / alpha * w
            n[index] = squares
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 10_000, bits: int = 18) -> np.ndarray:
    """Fit the classifier on documents that have a label of 0 or 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the
    ``label`` column.  About ``max_rows`` labelled rows are used, picked by a
    hash of the id; rows with a NULL label or id are left out.  Without any
    labelled row all weights are 0 and every score is 0.5.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label")) \
        .where("id is not null and label in (0, 1)")
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (docs.select(F.col("doc_id").alias("id"), text_or_empty("text").alias("text"))
              .join(F.broadcast(picked), "id"))

    def to_features(batches):
        for rows in batches:
            found = [features(text, bits) for text in rows["text"]]
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"],
                                "index": [i.astype("<u4").tobytes() for i, _ in found],
                                "value": [v.astype("<f4").tobytes() for _, v in found]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(rows["id"].to_numpy(np.uint64) * np.uint64(0x9E3779B97F4A7C15), kind="stable")
        ready = [(np.frombuffer(rows["index"][i], "<u4"), np.frombuffer(rows["value"][i], "<f4"), rows["label"][i])
                 for i in order]
        return pd.DataFrame({"weights": [follow_the_leader(ready, bits).tobytes()]})

    trained = (sample.mapInPandas(to_features, "id long, label double, index binary, value binary")
               .groupBy(F.lit("all")).applyInPandas(fit, "weights binary").collect())
    return np.frombuffer(trained[0][0], np.float32) if trained else np.zeros((1 << bits) + 1, np.float32)


def scorer(weights: np.ndarray) -> Callable[[str | Column], Column]:
    """A column function from text to the probability of label 1 (NULL text: as empty)."""
    bits = int(len(weights) - 1).bit_length() - 1

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        sums = np.empty(len(texts))
        for row, text in enumerate(texts):
            index, value = features(text, bits)
            sums[row] = weights[index] @ value
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return lambda text: probability(text_or_empty(text))
