"""Nearest neighbours of query vectors by a block matrix join on quantised vectors.

Vectors are scaled to unit length, rounded to 8-bit integers and packed into blocks. Every block
of candidates meets every block of queries once. The product of two integer blocks gives all
their cosines with a known error bound, since the rounding errors' lengths are stored. Pairs
that cannot be among a query's nearest by these bounds are dropped; the others are recomputed
from the original vectors in double precision. Each task keeps a heap of the nearest per query,
and the heaps are merged.

Vectors that are missing, zero, or hold missing or non-finite components take no part. Vectors
are compared only with vectors of the same length. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAREST = 5
#: Vectors in a block of queries or candidates.
BLOCK = 4096


def usable(vector: str) -> Column:
    """Whether a vector has a direction: all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows divided by their lengths; the largest component first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the lengths of their rounding errors."""
    scale = np.abs(units).max(axis=1) / 127
    small = np.rint(units / scale[:, None]).astype(np.int8)
    error = units - small * scale[:, None]
    return small, scale, np.sqrt((error * error).sum(axis=1)) + 1e-12


def packed(vectors: DataFrame, block: Column) -> DataFrame:
    """Blocks of vectors: ``block``, ``dim``, packed ``ids`` and ``rows``."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        rows = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        return pa.table({"block": table.column("block")[:1], "dim": table.column("dim")[:1],
                         "ids": pa.array([ids[order].tobytes()], pa.binary()),
                         "rows": pa.array([rows.astype(np.float64).tobytes()], pa.binary())})

    return (vectors.withColumn("block", block).groupBy("block", "dim")
            .applyInArrow(pack, "block long, dim int, ids binary, rows binary"))


def nearest_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                      k: int) -> Iterator[tuple[int, float, int]]:
    """The ``k`` nearest of ``rows`` to each query as (query id, cosine, id)."""
    q, r = unit_rows(queries), unit_rows(rows)
    (small_q, scale_q, error_q), (small_r, scale_r, error_r) = quantise(q), quantise(r)
    # Integer products up to 127 * 127 * 1040 are exact in single precision.
    kind = np.float32 if q.shape[1] <= 1040 else np.float64
    about = (small_q.astype(kind) @ small_r.astype(kind).T).astype(np.float64) * scale_q[:, None] * scale_r
    bound = error_q[:, None] + (1 + error_q[:, None]) * error_r + 1e-9
    about[query_ids[:, None] == ids] = -np.inf
    lower = about - bound
    least = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    at, other = np.nonzero((about + bound >= least[:, None]) & (about > -np.inf))
    for first in range(0, len(at), 1 << 16):
        a, b = at[first:first + (1 << 16)], other[first:first + (1 << 16)]
        exact = (q[a] * r[b]).sum(axis=1)
        order = np.lexsort((ids[b], -exact, a))
        a, b, exact = a[order], b[order], exact[order]
        starts = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1])))
        rank = np.arange(len(a)) - np.repeat(starts, np.diff(starts, append=len(a)))
        keep = rank < k
        yield from zip(query_ids[a[keep]].tolist(), exact[keep].tolist(), ids[b[keep]].tolist())


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest.

    ``vectors`` has columns ``id`` and ``vector``; every row is a candidate for every query but
    itself.
    """
    sound = (vectors.where(usable("vector")).select("id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
             .withColumn("dim", F.size("vector")))
    n_rows, n_queries = sound.agg(F.count("*"), F.count_if("asks")).first()
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n // BLOCK + 1))
    candidates = packed(sound.drop("asks"), deal(n_rows))
    asked = packed(sound.where("asks").drop("asks"), deal(n_queries)).select(
        F.col("block").alias("to"), "dim", F.col("ids").alias("query_ids"), F.col("rows").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[x], dtype=np.int64) for x in ("ids", "query_ids"))
                rows, queries = (np.frombuffer(row[x]).reshape(-1, row["dim"]) for x in ("rows", "queries"))
                for query, score, other in nearest_in_blocks(query_ids, queries, ids, rows, k):
                    heap = heaps.setdefault(query, [])
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
        found = [(query, -other, score) for query, heap in heaps.items() for score, other in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
            ["query_id", "vec_id", "score"])

    # Every candidate block is sent to each block of queries.
    sent = candidates.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries // BLOCK).cast("long"))))
    tiles = sent.join(asked, ["to", "dim"])
    best = tiles.select("dim", "ids", "rows", "query_ids", "queries").mapInArrow(
        search, "query_id long, vec_id long, score double")
    ranked = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("found"))
    return ranked.select("query_id", F.posexplode("found").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.far")).alias("score"))
