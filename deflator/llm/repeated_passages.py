"""Exact repeated passages across documents, found with a sparse suffix array.

Instead of a suffix at every word, only suffixes at selected words are kept: those whose first
:data:`HEAD` words have the smallest hash among :data:`WINDOW` neighbouring ones. The choice
depends on the words alone, so equal passages keep equal suffixes, and every run of
``HEAD + WINDOW - 1`` words, the length of a passage, has one. Suffixes are brought together
and sorted by their heads; neighbours with equal heads are the start of every possible match.
Around these the match is extended left and right: all runs of passage length that chose a
shared head are sorted, and runs that recur are matches.

The first occurrence of a run, by document id and position, is kept; every later one is a copy.
Copies that overlap or touch form one passage. Passages may recur within one document. White
space and the case of A-Z do not matter. Missing, empty and shorter texts have no passages.
Rows with the same id and text are one document, not copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator.llm.mixing import WORD
from deflator.llm.words import chunked, mix, run_hashes, word_hashes
from deflator.storage import cut_lineage

#: Words of a suffix that neighbours must share to be extended.
HEAD = 25
#: Neighbouring suffixes of which one is kept.
WINDOW = 26
#: Words of the shortest passage.
PASSAGE = HEAD + WINDOW - 1
#: Hashes sorted by one task.
SORTED = 2_000_000


def choices(heads: np.ndarray) -> np.ndarray:
    """The position of the smallest head hash in each window; the rightmost of equal ones."""
    if len(heads) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    # Minimum over windows by doubling: each step joins two shorter windows.
    order = (heads & ~np.uint64(0xFFFFF)) | (np.uint64(0xFFFFF) - (np.arange(len(heads), dtype=np.uint64) & np.uint64(0xFFFFF)))
    least, width = order, 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    low = np.uint64(0xFFFFF) - (least & np.uint64(0xFFFFF))
    start = np.arange(len(least), dtype=np.uint64)
    return (start + ((low - start) & np.uint64(0xFFFFF))).astype(np.int64)


def dealt(heads: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, parts: int) -> pa.RecordBatch:
    """Hashes with their document and word position, packed by the task that sorts them: one
    task has all of a head's."""
    part = (mix(heads) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    pack = lambda x: pa.array([v.tobytes() for v in np.split(x[order], starts[1:])] if len(x) else [], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(part[order][starts]), pack(hashes), pack(docs), pack(places.astype(np.int32))],
        ["part", "hashes", "docs", "places"])


PARTS = "part int, hashes binary, docs binary, places binary"


def sorted_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of a part in order of hash, document and position, and which start a new hash."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    hashes, docs, places = join("hashes", np.uint64), join("docs", np.int64), join("places", np.int32)
    order = np.lexsort((places, docs, hashes))
    hashes, docs, places = hashes[order], docs[order], places[order]
    # A row that the table has twice gives every suffix twice, at the same position.
    once = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]) | (places[1:] != places[:-1])))[:len(hashes)]
    hashes, docs, places = hashes[once], docs[once], places[once]
    return hashes, docs, places, np.concatenate(([True], hashes[1:] != hashes[:-1]))[:len(hashes)]


def shared_heads(documents: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``places``, the selected words of the document whose heads occur again."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, ends in chunked(batch.column(1)):
                words, first, _, _ = word_hashes(data, ends)
                heads = run_hashes(words, HEAD)
                hashes, docs, places = [], [], []
                for i, (start, stop) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    if stop - start >= PASSAGE:
                        at = np.unique(choices(heads[start:stop - HEAD + 1]))
                        hashes.append(heads[start + at])
                        docs.append(np.full(len(at), ids[row + i], dtype=np.int64))
                        places.append(at)
                if hashes:
                    hashes, docs, places = map(np.concatenate, (hashes, docs, places))
                    yield dealt(hashes, hashes, docs, places, parts)

    def recur(table: pa.Table) -> pa.Table:
        _, docs, places, new = sorted_runs(table)
        again = ~new | np.concatenate((~new[1:], [False]))
        docs, places = docs[again], places[again]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        starts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))[:len(docs)])
        offsets = np.append(starts, len(docs)).astype(np.int32)
        return pa.table({"doc_id": docs[starts], "places": pa.ListArray.from_arrays(pa.array(offsets), pa.array(places))})

    heads = documents.select("doc_id", "text").mapInArrow(emit, PARTS).groupBy("part").applyInArrow(
        recur, "doc_id long, places array<int>")
    return heads.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))


def copied_runs(documents: DataFrame, heads: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (word positions) and ``first_doc_id`` of recurring runs,
    without each run's first occurrence."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(2)
            for row, data, ends in chunked(batch.column(1)):
                words, first, _, _ = word_hashes(data, ends)
                heads, runs = run_hashes(words, HEAD), run_hashes(words, PASSAGE)
                own, hashes, docs, places = [], [], [], []
                for i, (start, stop) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    if stop - start < PASSAGE:
                        continue
                    chosen = choices(heads[start:stop - HEAD + 1])
                    shared = np.zeros(stop - start, dtype=bool)
                    shared[marks[row + i].values.to_numpy()] = True
                    at = np.flatnonzero(shared[chosen])
                    own.append(heads[start + chosen[at]])
                    hashes.append(runs[start + at])
                    docs.append(np.full(len(at), ids[row + i], dtype=np.int64))
                    places.append(at)
                if hashes:
                    yield dealt(*map(np.concatenate, (own, hashes, docs, places)), parts)

    def copies(table: pa.Table) -> pa.Table:
        _, docs, places, new = sorted_runs(table)
        origin = docs[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(docs) else docs
        docs, places, origin = docs[~new], places[~new], origin[~new]
        return merge_spans(docs, places, places + PASSAGE, origin)

    texts = documents.select("doc_id", "text").join(
        heads.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of")).select("doc_id", "text", "places")
    return texts.mapInArrow(emit, PARTS).groupBy("part").applyInArrow(copies, SPANS)


SPANS = "doc_id long, start int, end int, first_doc_id long"


def merge_spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, origin: np.ndarray) -> pa.Table:
    """Joins spans of one document with the same origin that overlap or touch."""
    order = np.lexsort((starts, origin, docs))
    docs, starts, ends, origin = docs[order], starts[order], ends[order], origin[order]
    group = np.concatenate(([0], np.cumsum((docs[1:] != docs[:-1]) | (origin[1:] != origin[:-1]))))[:len(docs)]
    reach = np.maximum.accumulate(ends + group * (1 << 32)) - group * (1 << 32)
    new = np.concatenate(([True], (group[1:] != group[:-1]) | (starts[1:] > reach[:-1])))[:len(docs)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(docs)) - 1 if len(docs) else first
    return pa.table({"doc_id": docs[first], "start": starts[first].astype(np.int32),
                     "end": reach[last].astype(np.int32), "first_doc_id": origin[first]})


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every copy of an earlier passage: ``doc_id``, word positions ``start`` and ``end``, and
    ``first_doc_id``, the document that keeps it."""
    size = documents.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    heads = cut_lineage(shared_heads(documents, size // 80 // SORTED + 8), "shared-heads")
    runs = copied_runs(documents, heads, size // 20 // SORTED + 8)
    spans = runs.groupBy("doc_id", "first_doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return join_spans(spans).select("doc_id", "start", "end", "first_doc_id")


def join_spans(spans: DataFrame) -> DataFrame:
    """One row per group of overlapping or touching ``spans`` of a row, sorted by start."""
    step = lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))))).otherwise(F.concat(done, F.array(x)))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    joined = spans.withColumn("span", F.explode(F.aggregate("spans", empty, step)))
    return joined.select(*[c for c in spans.columns if c != "spans"], "span.start", "span.end")


def repeated_rows_once(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each id and text of passage length; shorter texts stay as they are."""
    again = (documents.groupBy("doc_id", F.xxhash64("text").alias("hash")).count().where("count > 1")
             .select("doc_id").distinct())
    repeated = documents.join(again, "doc_id", "left_semi").select(documents.columns)
    long = F.coalesce(F.regexp_count("text", F.lit(WORD)) >= PASSAGE, F.lit(False))
    return (documents.join(again, "doc_id", "left_anti").select(documents.columns).unionByName(repeated.where(~long))
            .unionByName(repeated.where(long).dropDuplicates(["doc_id", "text"])))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with every copied passage cut out of its text; the first occurrence stays.

    A document left without words is dropped, unless it had none before. Of a row that occurs
    more than once, one stays if its text has the length of a passage. ``n_chars``, if there
    is such a column, follows the text.
    """
    spans = repeated_passages(documents).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text.encode()
                _, _, starts, _ = word_hashes(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
                edge = np.append(starts, len(data))
                keep, at = [], 0
                for start, end in sorted((c["start"], c["end"]) for c in cuts):
                    keep.append(data[at:max(at, edge[start])])
                    at = max(at, int(edge[end]))
                texts.append(b"".join([*keep, data[at:]]).decode("utf-8", "replace").rstrip())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["of", "clean"])

    changed = (documents.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("of")).select("doc_id", "text", "cuts")
               .mapInArrow(cut, "of long, clean string"))
    # Rows are kept whole, so that their columns may have any names.
    rows = repeated_rows_once(documents).select(F.struct("*").alias("row"))
    texts = rows.join(changed.dropDuplicates(["of"]), F.col("row.doc_id") == F.col("of"), "left").where("of is null or clean != ''")
    found = texts.withColumn("row", F.col("row").withField("text", F.coalesce("clean", "row.text"))).select("row.*")
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return found
