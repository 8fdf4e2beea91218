"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into column slices, kept apart.  A score is the sum of the
slices' partial scores.

1. Every task returns its best partial scores for each query.  Their vectors
   are scored in full; the k-th best of those scores is a safe lower bound.
2. The bound, divided by the number of slices, goes to all tasks.  They
   return every vector whose partial score reaches it: a vector below it in
   every slice cannot reach the bound in total.
3. The vectors returned are scored in full and ranked.

Queries are taken in blocks of bounded size.  Equal vectors share one entry
with their k + 1 smallest ids, which are all that a result can show.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemark.llm.storage import land

SLICES = 2
QUERIES_PER_BLOCK = 4096
CELLS_AT_ONCE = 1 << 22


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_list()).astype(np.float64)


def _partial_scores(rows: pd.DataFrame, queries: np.ndarray, width: int):
    """(first row, slice's vectors, queries x vectors scores) in pieces of bounded size."""
    for part, own in rows.groupby("slice"):
        asked = queries[:, part * width:(part + 1) * width].astype(np.float64)
        step = max(1, CELLS_AT_ONCE // len(queries))
        for at in range(0, len(own), step):
            piece = own.iloc[at:at + step]
            yield part, piece["entry"].to_numpy(), asked @ _matrix(piece["values"]).T


def _best_of_task(queries: np.ndarray, width: int, k: int):
    def search(batches):
        best: dict = {}
        for rows in batches:
            for part, entries, scores in _partial_scores(rows, queries, width):
                found = np.broadcast_to(entries, scores.shape)
                if part in best:
                    scores, found = np.hstack([best[part][0], scores]), np.hstack([best[part][1], found])
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best[part] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
        for part, (scores, entries) in best.items():
            yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), scores.shape[1]), "slice": part,
                                "entry": entries.ravel(), "partial": scores.ravel()})
    return search


def _reaching(queries: np.ndarray, width: int, least: np.ndarray):
    def search(batches):
        for rows in batches:
            for _, entries, scores in _partial_scores(rows, queries, width):
                query, at = np.nonzero(scores >= least[:, None])
                yield pd.DataFrame({"query": query, "entry": entries[at]})
    return search


def _scored(pairs: DataFrame, entries: DataFrame, queries: np.ndarray, ids: np.ndarray, k: int) -> DataFrame:
    """The k best of the given (query, entry) pairs by full score: query_id, rank, vec_id, score."""
    def score(batches):
        for rows in batches:
            if len(rows):
                vectors = np.stack(rows["vector"].to_list()).astype(np.int64)
                asked = rows["query"].to_numpy()
                yield pd.DataFrame({"query": asked, "query_id": ids[asked], "ids": rows["ids"],
                                    "score": np.einsum("ij,ij->i", queries[asked], vectors)})

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return pairs.join(entries, "entry").select("query", "vector", "ids") \
        .mapInPandas(score, "query long, query_id long, ids array<long>, score long") \
        .select("query", "query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.  The score is the inner product of the scaled integer vectors;
    ties go to the smaller vec_id.  Rows without an id, and vectors that are
    NULL or hold a NULL or non-finite component, take no part.  Equal rows
    count once; shorter vectors are filled with zeros.  Scores must fit in 64
    bits.
    """
    valid = vectors.select("vec_id", scaled(F.col("embedding"), scale).alias("vector")) \
        .where("vec_id is not null and vector is not null and size(vector) > 0").distinct()
    width = valid.agg(F.max(F.size("vector"))).first()[0] or SLICES
    width = -(-width // SLICES)
    filled = valid.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("long"), F.lit(width * SLICES) - F.size("vector"))))
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = land(filled.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                   .groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
                   .withColumn("entry", F.monotonically_increasing_id()), "vectors")
    slices = reduce(DataFrame.unionByName, [entries.select(
        F.lit(part).alias("slice"), "entry", F.slice("vector", part * width + 1, width).alias("values"))
        for part in range(SLICES)])

    asked = land(filled.where(is_query).withColumn("number", F.xxhash64("vec_id", "vector")), "queries")
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod("number", F.lit(blocks)) == block).select("vec_id", "vector").toPandas()
        if rows.empty:
            continue
        queries, ids = np.stack(rows["vector"].to_list()).astype(np.int64), rows["vec_id"].to_numpy(np.int64)
        lists = slices.mapInPandas(_best_of_task(queries, width, k + 1), "query long, slice int, entry long, partial double")
        leading = Window.partitionBy("query", "slice").orderBy(F.col("partial").desc(), "entry")
        first = lists.withColumn("place", F.row_number().over(leading)).where(F.col("place") <= k + 1) \
            .select("query", "entry").distinct()
        bound = np.full(len(ids), -np.inf)
        for query, score in _scored(first, entries, queries, ids, k).where(F.col("rank") == k).select("query", "score").collect():
            bound[query] = score
        # Sums of doubles are exact below 2^53; the slack covers larger scores.
        least = bound / SLICES - np.where(np.isfinite(bound), np.abs(bound), 0) * 1e-12
        enough = slices.mapInPandas(_reaching(queries, width, least), "query long, entry long").distinct()
        results.append(land(_scored(enough, entries, queries, ids, k).select("query_id", "rank", "vec_id", "score"), "matches"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, results)
