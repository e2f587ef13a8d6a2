"""Nearest vectors by cosine, over partitions that are learned from a neighbour graph.

A bounded sample of vectors is linked to its nearest neighbours, and the graph is
halved again and again into parts of equal size that cut few links. A linear
classifier learns which part a vector belongs to. It files every vector under
its likeliest part and sends a query to its likeliest ones, where candidates are
ranked by their exact cosine. How many parts a query visits is measured on the
sample: as many as it takes to meet RECALL of all neighbours there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 8_192
ROWS_PER_PART = 4_000
MOST_PARTS = 128
LINKS = 10
RECALL = 0.95
BLOCK = 4_000


@dataclass(frozen=True)
class Partitions:
    """The classifier over unit vectors, with weights and an offset for each part, and the parts to visit."""

    weights: np.ndarray
    offsets: np.ndarray
    visited: int = 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts by falling likelihood, one row per vector."""
        if len(self.offsets) == 1:
            return np.zeros((len(vectors), 1), np.int64)
        return np.argsort(-(vectors @ self.weights + self.offsets), axis=1, kind="stable")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values in range.
    x = x / np.abs(x).max(axis=1, keepdims=True) if len(x) else x
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True)) if len(x) else x


def _neighbour_graph(x: np.ndarray) -> np.ndarray:
    """The nearest other rows of every row."""
    links = min(LINKS, len(x) - 1)
    found = []
    for i in range(0, len(x), 512):
        near = x[i : i + 512] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def _halve(graph: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into equal halves that cut few links.

    Values spread along the links until they vary slowly over the graph; the
    median then separates regions with few links between them.
    """
    place = np.full(len(graph), -1)
    place[rows] = np.arange(len(rows))
    links = place[graph[rows]]
    inside = links >= 0
    value = rng.standard_normal(len(rows))
    for _ in range(60):
        pulled = (value[links] * inside).sum(axis=1)
        # Links count in both directions.
        np.add.at(pulled, links[inside], np.repeat(value, inside.sum(axis=1)))
        degree = inside.sum(axis=1) + np.bincount(links[inside], minlength=len(rows))
        value = (value + pulled / np.maximum(degree, 1)) / 2
        value -= value.mean()
        value /= np.abs(value).max() + 1e-12
    order = np.argsort(value, kind="stable")
    return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]


def learn_partitions(vectors: np.ndarray, parts: int) -> Partitions:
    """Partition the neighbour graph of a sample of unit vectors, and learn to route to its parts."""
    groups = [np.arange(len(vectors))]
    rng = np.random.default_rng(7)
    if parts > 1:
        graph = _neighbour_graph(vectors)
        while len(groups) < parts:
            groups = [half for rows in groups for half in _halve(graph, rows, rng)]
    truth = np.zeros((len(vectors), len(groups)))
    for part, rows in enumerate(groups):
        truth[rows, part] = 1
    weights, offsets = np.zeros((vectors.shape[1], len(groups))), np.zeros(len(groups))
    for _ in range(300 if parts > 1 else 0):
        guess = vectors @ weights + offsets
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        miss = truth - guess / guess.sum(axis=1, keepdims=True)
        weights += 20 * vectors.T @ miss / len(vectors)
        offsets += 2 * miss.mean(axis=0)
    model = Partitions(weights, offsets)
    if parts == 1:
        return model
    ranked = model.ranked(vectors)
    # The place of each neighbour's own part in the ranking of the vector that looks for it.
    places = np.argmax(ranked[:, None, :] == ranked[graph, :1][:, :, :1], axis=2)
    return Partitions(weights, offsets, int(np.quantile(places, RECALL, method="higher")) + 1)


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k nearest candidates of every query in one block, ties to the smaller id."""
    ids, vectors = candidates["id"].to_numpy(), _matrix(candidates["vector"])
    own, wanted = queries["id"].to_numpy(), _matrix(queries["vector"])
    out_query, out_id, out_score = [], [], []
    if len(ids) and len(own):
        order = np.argsort(ids, kind="stable")
        ids, unit, wanted = ids[order], _unit(vectors[order]), _unit(wanted)
        # Of equal vectors only the k + 1 smallest ids can be among the nearest.
        _, same = np.unique(unit, axis=0, return_inverse=True)
        same = same.reshape(-1)
        by_vector = np.argsort(same, kind="stable")
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(same[by_vector])) + 1])
        rank = np.arange(len(ids)) - np.repeat(firsts, np.diff(np.append(firsts, len(ids))))
        kept = np.sort(by_vector[rank <= k])
        ids, unit = ids[kept], unit[kept]
        for i in range(0, len(own), 256):
            near = wanted[i : i + 256] @ unit.T
            for q, row in enumerate(near, i):
                row[ids == own[q]] = -np.inf
                edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                # Rounding differs with the place in a block, so close ones are computed again alike.
                close = np.flatnonzero((row >= edge - 1e-12) & (row > -np.inf))
                score = (unit[close] * wanted[q]).sum(axis=1)
                top = np.lexsort((ids[close], -score))[:k]
                out_query += [own[q]] * len(top)
                out_id += ids[close][top].tolist()
                out_score += score[top].tolist()
    return pa.table(
        {
            "query_id": pa.array(out_query, pa.int64()),
            "id": pa.array(out_id, pa.int64()),
            "score": pa.array(out_score, pa.float64()),
        }
    )


def usable(vectors: DataFrame, id_col: str, vector_col: str, length: int | None = None) -> tuple[DataFrame, int | None]:
    """`id` and `vector` of the rows that have a direction.

    Leaves out null and zero vectors, those with a null or non-finite component,
    null ids, and vectors that are not of the given length, or the most common one,
    which is also returned.
    """
    value = F.col("vector")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where("id is not null and vector is not null").where(~bad).where(F.exists(value, lambda x: x != 0))
    length = length or rows.agg(F.mode(F.size(value), True)).first()[0]
    return rows.where(F.size(value) == F.lit(length)), length


def nearest(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5
) -> DataFrame:
    """The k nearest rows of `vectors` for every row of `queries`, a row with the query's id left out.

    Returns `query_id`, `rank` from 1, the id column and `score`, the cosine of
    the original vectors in double precision. Ties go to the smaller id. Rows
    without a direction take no part (see `usable`), nor do queries of another length
    than most vectors. A repeated query is answered once; a repeated row of `vectors`
    can be found as often as it occurs. Tables of up to ROWS_PER_PART
    rows have one part and exact results. The classifier is fitted to SAMPLE
    vectors at most; every vector is filed and searched.
    """
    rows, length = usable(vectors, id_col, vector_col)
    wanted = usable(queries, id_col, vector_col, length)[0].dropDuplicates(["id"])
    count = rows.count()
    parts = 1
    while parts < MOST_PARTS and count > ROWS_PER_PART * parts:
        parts *= 2
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"] if count else None
    model = learn_partitions(_unit(_matrix(sample)), parts) if count else Partitions(np.zeros((0, 1)), np.zeros(1))

    def route(number: int):
        def run(batches):
            for batch in batches:
                if len(batch):
                    near = model.ranked(_unit(_matrix(batch["vector"])))[:, :number]
                    yield pa.record_batch(
                        {"id": batch["id"], "vector": batch["vector"], "parts": pa.array(near.tolist(), pa.list_(pa.int32()))}
                    )

        return run

    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"id long, vector {kind}, parts array<int>"
    filed = rows.mapInArrow(route(1), schema).select("id", "vector", F.explode("parts").alias("part"))
    sent = wanted.mapInArrow(route(model.visited), schema).select("id", "vector", F.explode("parts").alias("part"))
    # A crowded part is searched in blocks: each block of its queries meets each block of its rows.
    sizes = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
    asked = sent.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(sizes.join(asked, "part"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = sent.join(blocks, "part").select("*", own("query_blocks").alias("q")).select("*", every("row_blocks").alias("r"))
    right = filed.join(blocks, "part").select("*", own("row_blocks").alias("r")).select("*", every("query_blocks").alias("q"))
    keys = ["part", "q", "r"]
    found = (
        left.select(*keys, "id", "vector")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
        .applyInArrow(lambda a, b: _best(a, b, k), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
