"""Near-duplicate passages across documents by compact windows.

Every five-word shingle gets :data:`HASHES` random values. For one of them, a text's Cartesian
tree groups all its passages by their smallest value: a tree node is a window around one shingle
in which that shingle has the smallest value, so all passages inside it that hold the shingle
share one signature. Windows shorter than a passage are left out, which leaves about two per
passage length. All windows with the same signature are joined with each other, and their
overlap around the common shingle is a candidate. Of texts that are equal word for word, only the
first in order of document id is compared with other texts, and the rest with that one. Candidates of the same two documents that touch are joined, and those on which
:data:`AGREE` hashes agree are verified: both passages are trimmed to the stretches that they
share, of which each must still have :data:`PASSAGE` words and a Jaccard similarity of its
shingles of 0.75 or more.

Missing, empty and short texts have no passages. Passages may recur within one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator.llm.words import SHINGLE_WORDS, chunked, mix, run_hashes, word_hashes
from deflator.storage import cut_lineage

PASSAGE = 50
WIDTH = PASSAGE - SHINGLE_WORDS + 1
HASHES, AGREE = 5, 2
SIMILARITY = 0.75
#: Windows, or candidates, brought together in one task.
JOINED = 1_000_000
#: Pairs of windows put into one batch.
PAIRED = 1_000_000
_SPREAD = 0x9E3779B1


def compact_windows(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of at least :data:`WIDTH` values: first, smallest and last position. ``left`` and
    ``right`` are the first and last positions of the texts."""
    bits = max(20, len(values).bit_length())
    mask, back = np.uint64((1 << bits) - 1), np.uint64(pow(_SPREAD, -1, 1 << bits))
    # The low bits tell the position; scrambled, so that equal values split a text evenly.
    place = np.arange(len(values), dtype=np.uint64) * np.uint64(_SPREAD) & mask
    table = [values & ~mask | place]
    while 2 << (len(table) - 1) <= len(values):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    found = []
    while len(left := left[wide := right - left + 1 >= WIDTH]):
        right = right[wide]
        level = np.frexp(right - left + 1)[1] - 1
        least = np.zeros(len(left), dtype=np.uint64)
        for k in np.unique(level):
            own = level == k
            least[own] = np.minimum(table[k][left[own]], table[k][right[own] - (1 << int(k)) + 1])
        middle = ((least & mask) * back & mask).astype(np.int64)
        found.append((left, middle, right))
        left, right = np.concatenate((left, middle + 1)), np.concatenate((middle - 1, right))
    empty = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (empty, empty, empty)


def packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part with its values of each column as bytes."""
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    cut = lambda x: pa.array([v.tobytes() for v in np.split(x[order], starts[1:])] if len(x) else [], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(part[order][starts].astype(np.int32)), *map(cut, columns.values())],
                                      ["part", *columns])


def unpacked(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    """The columns of :func:`packed` rows."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind) for name, kind in kinds.items()]


WINDOWS = {"keys": np.uint64, "docs": np.int64, "texts": np.uint64, "left": np.int32, "middle": np.int32, "right": np.int32}
PAIRS = {"doc": np.int64, "start": np.int32, "end": np.int32, "other": np.int64, "other_start": np.int32, "agree": np.int32}


def candidates(documents: DataFrame, parts: int) -> DataFrame:
    """Packed overlaps of windows with equal signatures, by part of their two documents."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, ends in chunked(batch.column(1)):
                words, first, _, _ = word_hashes(data, ends)
                shingles = run_hashes(words, SHINGLE_WORDS)
                text = np.flatnonzero(np.diff(first) >= PASSAGE)
                whole = np.zeros(len(first) - 1, dtype=np.uint64)
                for i in text.tolist():
                    whole[i] = run_hashes(words[first[i]:first[i + 1]], int(first[i + 1] - first[i]))[0]
                found = []
                for i in range(HASHES if len(text) else 0):
                    values = mix(shingles + np.uint64(i + 1))
                    left, middle, right = compact_windows(values, first[text], first[text + 1] - SHINGLE_WORDS)
                    own = np.searchsorted(first, middle, "right") - 1
                    # The low digit of a signature tells the hash.
                    keys = values[middle] // np.uint64(8) * np.uint64(8) + np.uint64(i)
                    found.append((keys, ids[row + own], whole[own], *((x - first[own]).astype(np.int32) for x in (left, middle, right))))
                if found:
                    columns = dict(zip(WINDOWS, map(np.concatenate, zip(*found))))
                    yield packed((mix(columns["keys"]) % np.uint64(parts)).astype(np.int64), columns)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, texts, left, middle, right = unpacked(pa.Table.from_batches(list(batches)), WINDOWS)
        order = np.lexsort((docs, middle, texts, keys))
        keys, docs, texts, left, middle, right = (x[order] for x in (keys, docs, texts, left, middle, right))

        def overlaps(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
            swap = (docs[one] < docs[two]) | ((docs[one] == docs[two]) & (middle[one] < middle[two]))
            one, two = np.where(swap, two, one), np.where(swap, one, two)
            low = np.maximum((left - middle)[one], (left - middle)[two])
            high = np.minimum((right - middle)[one], (right - middle)[two])
            keep = (high - low + 1 >= WIDTH) & ((docs[one] != docs[two]) | (middle[one] - middle[two] >= WIDTH))
            one, two, low, high = one[keep], two[keep], low[keep], high[keep]
            columns = dict(zip(PAIRS, (docs[one], middle[one] + low, middle[one] + high + 1, docs[two], middle[two] + low,
                                       (1 << (keys[one] % np.uint64(8)).astype(np.int32)).astype(np.int32))))
            part = mix(docs[one].view(np.uint64) ^ mix(docs[two].view(np.uint64))) % np.uint64(parts)
            return packed(part.astype(np.int64), columns)

        # The same window of equal texts: all but the first are compared with the first only.
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1]) | (middle[1:] != middle[:-1])))[:len(keys)]
        first = np.flatnonzero(new)
        copies = np.flatnonzero(~new)
        yield overlaps(copies, first[np.cumsum(new)[copies] - 1])
        end = np.searchsorted(keys[first], keys[first], "right")
        at, step, waiting, size = np.arange(len(first)), 1, [], 0
        while len(at := at[at + step < end[at]]):
            waiting.append((first[at], first[at + step]))
            size, step = size + len(at), step + 1
            if size >= PAIRED:
                yield overlaps(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        if waiting:
            yield overlaps(*map(np.concatenate, zip(*waiting)))

    schema = lambda columns: "part int, " + ", ".join(f"{name} binary" for name in columns)
    return (documents.select("doc_id", "text").mapInArrow(emit, schema(WINDOWS))
            .groupBy("part").applyInArrow(match, schema(PAIRS)))


def joined(overlaps: DataFrame) -> DataFrame:
    """Candidate passages: touching overlaps of two documents, with enough hashes that agree."""

    def join(table: pa.Table) -> pa.Table:
        doc, start, end, other, other_start, agree = unpacked(table, PAIRS)
        order = np.lexsort((start, other, doc))
        doc, start, end, other, other_start, agree = (x[order] for x in (doc, start, end, other, other_start, agree))
        pair = np.concatenate(([0], np.cumsum((doc[1:] != doc[:-1]) | (other[1:] != other[:-1]))))[:len(doc)]
        reach = np.maximum.accumulate(end + (pair << 32)) - (pair << 32)
        first = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (start[1:] >= reach[:-1])))[:len(doc)])
        if not len(first):
            return pa.table({name: pa.array([], kind) for name, kind in zip(FOUND, FOUND_KINDS)})
        other_end = np.maximum.reduceat(other_start + end - start, first)
        keep = np.bitwise_count(np.bitwise_or.reduceat(agree, first)) >= AGREE
        columns = (doc[first], start[first], np.maximum.reduceat(end, first), other[first],
                   np.minimum.reduceat(other_start, first), other_end)
        return pa.table({name: pa.array(x[keep], kind) for name, x, kind in zip(FOUND, columns, FOUND_KINDS)})

    return overlaps.groupBy("part").applyInArrow(
        join, "doc_id long, start int, end int, other_doc_id long, other_start int, other_end int")


FOUND = ("doc_id", "start", "end", "other_doc_id", "other_start", "other_end")
FOUND_KINDS = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32())


def shared_stretch(own: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """The stretch of ``own`` with most values of ``other``: each missing one costs three."""
    gain = np.concatenate(([0], np.cumsum(np.where(np.isin(own, other), 1, -3))))
    rise = gain - np.minimum.accumulate(gain)
    end = int(rise.argmax())
    return int(gain[:end + 1].argmin()), end


def shared_stretches(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """All similar stretches of passage length: first and last-plus-one position in ``x`` and in
    ``y``, and their similarity. What lies around a stretch found is searched again."""
    todo = [(0, len(x), 0, len(y))]
    while todo:
        left, right, low, high = todo.pop()
        own, other = x[left:right], y[low:high]
        if min(len(own), len(other)) < WIDTH or np.isin(own, other).sum() < SIMILARITY * WIDTH:
            continue
        a, b = shared_stretch(own, other)
        c, d = shared_stretch(other, own[a:b])
        # Parts that lie together here can lie apart in the other text.
        start, end = shared_stretch(own[a:b], other[c:d])
        a, b, c, d = left + a + start, left + a + end, low + c, low + d
        mine, its = np.unique(x[a:b]), np.unique(y[c:d])
        same = len(np.intersect1d(mine, its, assume_unique=True))
        if min(b - a, d - c) >= WIDTH and same >= SIMILARITY * (len(mine) + len(its) - same):
            yield a, b, c, d, same / (len(mine) + len(its) - same)
        todo += [(left, a, low, high), (b, right, low, high), (a, b, low, c), (a, b, d, high)]


def near_passages(documents: DataFrame) -> DataFrame:
    """Pairs of near-duplicate passages: ``doc_id``, ``start``, ``end`` (word positions), the same
    of the other document, and their ``similarity``."""
    size = documents.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    overlaps = candidates(documents, size // 25 // JOINED + 8)
    found = cut_lineage(joined(overlaps).withColumn("pair", F.xxhash64(*FOUND)), "passage-candidates")
    sides = [found.select(F.col(doc).alias("of"), F.struct("pair", F.lit(side).alias("side"), F.col(a).alias("start"), F.col(b).alias("end")).alias("cut"))
             for side, (doc, a, b) in enumerate((FOUND[:3], FOUND[3:]))]
    # A document much copied from is cut by several tasks.
    cuts = sides[0].union(sides[1]).groupBy("of", F.pmod(F.col("cut.pair"), F.lit(64)).alias("share")).agg(F.collect_list("cut").alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in chunked(batch.column(0)):
                words, first, _, _ = word_hashes(data, ends)
                shingles = (run_hashes(words, SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32)
                rows = [(c["pair"], c["side"], shingles[at + c["start"]:at + c["end"]].tobytes())
                        for i, at in enumerate(first[:-1].tolist()) for c in batch.column(1)[row + i].as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.binary()))],
                    ["pair", "side", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (x, y) in enumerate(zip(batch.column(6).to_pylist(), batch.column(7).to_pylist())):
                x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
                rows += [(i, *found) for found in shared_stretches(x, y)]
            keep = batch.take(pa.array([r[0] for r in rows], pa.int64()))
            move = lambda column, by: pa.array(keep.column(column).to_numpy() + np.array([r[by] for r in rows], dtype=np.int32), pa.int32())
            last = pa.array(np.array([SHINGLE_WORDS - 1] * len(rows), dtype=np.int32))
            end = lambda column, by: pa.array(move(column, by).to_numpy() + last.to_numpy(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [keep.column(0), move(1, 1), end(1, 2), keep.column(3), move(4, 3), end(4, 4),
                 pa.array([r[5] for r in rows], pa.float64())], [*FOUND, "similarity"])

    texts = documents.select("doc_id", "text").join(cuts, F.col("doc_id") == F.col("of")).select("text", "cuts")
    pieces = cut_lineage(texts.mapInArrow(cut, "pair long, side int, shingles binary"), "passage-shingles")
    side = lambda n, name: pieces.where(F.col("side") == n).select("pair", F.col("shingles").alias(name))
    both = found.join(side(0, "x"), "pair").join(side(1, "y"), "pair").select(*FOUND, "x", "y")
    return both.mapInArrow(verify, "doc_id long, start int, end int, other_doc_id long, other_start int, other_end int, similarity double")
