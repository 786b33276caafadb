"""Near-duplicate vectors by randomly rotated binary codes with correction factors.

A vector of unit length is rotated at random and reduced to the signs of its components. Its
correction factor is the cosine between the rotated vector and its code. The product of a whole
vector with another one's code, divided by that factor, is an unbiased estimate of their cosine,
with an error that a confidence bound limits. Pairs whose bound lies below the threshold are
dropped; all others are computed exactly from the original vectors.

Vectors are compared within their label if they share one of :data:`TABLES` short pieces of the
code. A pair at the threshold does with a probability above 0.999, a closer pair more likely
still. Labels and pieces that many vectors share are split into blocks, and every pair of blocks
is a task of its own, so no group is bounded by a task's memory and none is cut short. Equal
vectors are compared once.

Vectors that are missing, zero, or hold missing or non-finite components link with nothing, as
do vectors without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator.llm.components import connected_components
from deflator.llm.nearest import unit_rows, usable
from deflator.storage import cut_lineage

SIMILARITY = 0.93
#: Pieces of the code that serve as keys, and their bits.
TABLES = 24
PIECE = 10
#: Standard deviations of the estimate that the confidence bound allows for.
CONFIDENCE = 6.0
#: Vectors of one key in a block.
BLOCK = 1024
SEED = 7


def rotation(dim: int, width: int, seed: int = SEED) -> np.ndarray:
    """``width`` random directions as columns; orthogonal in groups of ``dim``."""
    random = np.random.default_rng([seed, dim])
    groups = [np.linalg.qr(random.standard_normal((dim, dim)))[0] for _ in range(-(-width // dim))]
    return np.concatenate(groups, axis=1)[:, :width]


def pieces(units: np.ndarray) -> np.ndarray:
    """The keys of each vector: one number per piece of its code."""
    signs = units @ rotation(units.shape[1], TABLES * PIECE) > 0
    return signs.reshape(len(units), TABLES, PIECE) @ (1 << np.arange(PIECE))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs with a cosine of at least ``threshold``."""
    x, y = unit_rows(left), unit_rows(right)
    dim = x.shape[1]
    turned = rotation(dim, dim, SEED + 1)
    x_turned, y_turned = x @ turned, y @ turned
    signs = np.where(y_turned > 0, 1.0, -1.0) / np.sqrt(dim)
    factor = (y_turned * signs).sum(axis=1)
    estimate = (x_turned @ signs.T) / factor
    spread = CONFIDENCE * np.sqrt(np.maximum(0.0, 1 - factor**2) / factor**2 / max(1, dim - 1))
    a, b = np.nonzero(estimate + spread >= threshold)
    near = np.concatenate([(x[a[i:i + 65536]] * y[b[i:i + 65536]]).sum(axis=1) >= threshold
                           for i in range(0, len(a), 65536)] or [np.zeros(0, dtype=bool)])
    return a[near], b[near]


def candidate_keys(vectors: DataFrame) -> DataFrame:
    """Each vector once per key: ``label``, ``dim``, ``piece`` and the vector's columns."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(2).to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                keys = pieces(unit_rows(own.column(3).flatten().to_numpy().reshape(len(own), dim)))
                keys = keys + (np.arange(TABLES) << PIECE)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:3], pa.ListArray.from_arrays(
                        pa.array(np.arange(0, keys.size + 1, TABLES, dtype=np.int32)), pa.array(keys.ravel().astype(np.int32)))],
                    ["id", "label", "dim", "pieces"])

    return vectors.select("id", "label", "dim", "vector").mapInArrow(emit, "id long, label long, dim int, pieces array<int>")


def linked_vectors(vectors: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ids with an equal label and a cosine of at least ``threshold``.

    ``vectors`` has columns ``id``, ``label``, ``dim`` and ``vector``; ids are unique.
    """
    keyed = candidate_keys(vectors).select("id", "label", "dim", F.explode("pieces").alias("piece"))
    keys = ["label", "dim", "piece"]
    groups = keyed.groupBy(*keys).agg((F.ceil(F.count("*") / BLOCK)).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    # Each block meets every block of its key: the smaller number comes first in a task's name.
    dealt = keyed.join(groups, keys).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tasks = dealt.select("id", F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    rows = tasks.join(vectors.select("id", "vector"), "id").repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: pa.Table | None = None
        for batch in batches:
            left = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
            task = left.column("task").to_numpy()
            end = int(np.searchsorted(task, task[-1]))  # the last task may go on in the next batch
            if end:
                yield pairs(left[:end])
                left = left[end:]
        if left is not None and len(left):
            yield pairs(left)

    def pairs(table: pa.Table) -> pa.RecordBatch:
        ids, task = table.column("id").to_numpy(), table.column("task").to_numpy()
        values = table.column("vector").combine_chunks()
        offsets, flat = values.offsets.to_numpy(), values.flatten().to_numpy()
        offsets = offsets - offsets[0]
        edges = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
        found = [np.zeros((2, 0), dtype=np.int64)]
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if stop - start > 1:
                own = flat[offsets[start]:offsets[stop]].reshape(stop - start, -1)
                a, b = close_pairs(own, own, threshold)
                a, b = ids[start + a], ids[start + b]
                found.append(np.stack((a[a < b], b[a < b])))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.select("id", "task", "vector").mapInArrow(compare, "a long, b long").distinct()


def near_copies(vectors: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` has columns ``id``, ``label`` and ``vector``. Equal vectors of a label are linked
    with each other and counted, but compared with others only once.
    """
    sound = vectors.where(F.col("label").isNotNull() & usable("vector")).select(
        "id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    known = cut_lineage(sound.withColumn("content", F.xxhash64("label", F.to_json("vector"))), "vector-contents")
    classes = cut_lineage(known.groupBy("label", "content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dim", F.size("vector")), "vector-classes")
    links = cut_lineage(linked_vectors(classes, threshold), "vector-links")
    reached = connected_components(links, "vector-components")
    copies = classes.select(F.col("id").alias("b"), "copies")
    partners = (links.union(links.select("b", "a")).join(copies, "b").groupBy(F.col("a").alias("id"))
                .agg(F.sum("copies").alias("partners")))
    placed = (classes.select("label", "content", "id", "copies").join(partners, "id", "left")
              .join(reached.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "content", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    found = known.select("id", "label", "content").join(placed, ["label", "content"]).select(
        F.col("id").alias("of"), "n_links", "component_id")
    own = F.coalesce("component_id", "id")
    return vectors.select("id").join(found, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), (own == F.col("id")).alias("kept"))
