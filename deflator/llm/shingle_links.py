"""Near-duplicate documents by an exact Jaccard join of their five-word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of 0.75 or more.
Candidates come from parity sketches. Per band of set sizes, a hash deals the shingles into
parts, and a part's sketch word is the XOR of its shingles' hashes. A differing shingle changes
one sketch word, so the number of words that differ is a lower bound of the sets' symmetric
difference, and linked sets of size n differ in at most n / 3 words. By the pigeonhole
principle they share one of the first n / 3 + 1 words in any order common to all documents.
The order puts words found in many documents last, so common lines make no candidates.

Sets that share a sketch word form a group. A short sketch of one bit per part, whose Hamming
distance has the same lower bound, rules out most pairs of a group that share a passage only.
Each group is first compared with one centre; sets
that do not end in the centre's component are then compared with the group's other sets. Thus
no link is lost, and groups of near copies need about one comparison per set. Equal sets are
one class from the start. All similarities are computed from the whole sets.

Documents without words have an empty set, and are linked with nothing. Repeated rows and
documents with equal texts share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator.llm.components import connected_components
from deflator.llm.words import mix, shingle_sets
from deflator.storage import cut_lineage

#: Linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Set sizes of a band span this factor.
BAND = 8
#: A sketch word is common when this share of all documents has it; at most the mean number of
#: words in a sketch times its inverse can be, whatever the number of documents.
COMMON = 1 / 8192
#: Sketch words counted at once, and their least count there to be reported.
COUNTED_WORDS, REPORTED = 4_000_000, 3
#: Least bits of a short sketch; larger sets have as many as shingles, up to a power of two.
BITS = 1024
#: Mean number of sets in a block of a large group, and pairs of sets compared at once.
BLOCK = 64
COMPARED_PAIRS = 500_000
#: Sketch words brought together in one task, and packed at once.
GROUP_WORDS = 1_000_000
PACKED_WORDS = 500_000


def set_id(shingles: np.ndarray) -> np.int64:
    """A hash of a shingle set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return mix(np.array([total]))[0].view(np.int64)


def sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """The non-empty words of a set's parity sketch in a size band."""
    top = BAND ** (band + 1)
    parts = np.uint64(top // 2 if top >= 512 else 1024)
    part = ((mix(shingles + np.uint64(band + 1)) >> np.uint64(32)) * parts) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    words = np.bitwise_xor.reduceat(shingles[order], starts)
    return mix(words + mix(part[starts] + np.uint64(band << 40)))


def sketch_bits(shingles: np.ndarray) -> bytes:
    """The packed parities of the numbers of shingles in equal parts of the hash range."""
    bits = max(BITS, 1 << (len(shingles) - 1).bit_length())
    part = (mix(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=bits) & 1).astype(bool)).tobytes()


def bands(size: int) -> set[int]:
    """The bands in which a set of this size meets any set it can be linked with: each pair
    meets in the band of the larger set."""
    band = lambda n: next(b for b in range(64) if n < BAND ** (b + 1))
    return {band(size), band(size * 100 // SIMILARITY)}


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut by the length of their texts, the last column, to about :data:`PACKED_WORDS`."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy())
        piece = size // (PACKED_WORDS * 6)
        edges = np.flatnonzero(np.diff(piece, prepend=-1, append=-1)) if len(piece) else []
        for start, stop in zip(edges[:-1], edges[1:]):
            yield batch.slice(start, stop - start)


def profiles(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``set_id`` and sketch ``bits`` of each document's shingle set. Rows with ``words``
    instead carry sketch words that several documents of one task have, with their ``counts``."""

    names = ["doc_id", "size", "set_id", "bits", "words", "counts"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in in_pieces(batches):
            sizes, ids, bits = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                bits.append(sketch_bits(shingles) if len(shingles) else None)
                if len(shingles):
                    found += [sketch(shingles, band) for band in bands(len(shingles))]
                    held += len(shingles)
            none = pa.nulls(len(sizes), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bits, pa.binary()),
                none, none], names)
            if held > COUNTED_WORDS:
                yield often(found)
                found, held = [], 0
        if found:
            yield often(found)

    def often(found: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(found)
        every.sort()
        starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
        counts = np.diff(starts, append=len(every))
        keep = counts >= REPORTED
        lists = [pa.array([x.astype(np.int64)], pa.list_(pa.int64())) for x in (every[starts[keep]].view(np.int64), counts[keep])]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), *lists], names)

    return documents.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, size long, set_id long, bits binary, words array<long>, counts array<long>")


def common_words(profiled: DataFrame, n_documents: int) -> np.ndarray:
    """Sorted sketch words that at least a share :data:`COMMON` of the documents have."""
    each = profiled.where("words is not null").select(F.explode(F.arrays_zip("words", "counts")).alias("x"))
    rows = (each.groupBy(F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("n"))
            .where(F.col("n") >= n_documents * COMMON).select("word").toPandas())
    return np.sort(rows["word"].to_numpy(dtype=np.int64).view(np.uint64))


def member(words: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which words are among the ``ordered`` ones."""
    return ordered[np.minimum(np.searchsorted(ordered, words), len(ordered) - 1)] == words if len(ordered) else np.zeros(len(words), dtype=bool)


def shared_words(documents: DataFrame, common: np.ndarray, n_groups: int) -> DataFrame:
    """Groups of sets that share a sketch word: ``group_id``, ``set_id``, ``size``, ``score``, ``rare``.

    Groups with equal members are given once. In groups of a common word, ``score`` is the number of
    common words a set has, and ``rare`` the number of its others; elsewhere they are -1 and 0.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in in_pieces(batches):
            words, owners, sizes, scores, rares = [], [], [], [], []
            for shingles in shingle_sets(batch.column(0)):
                if not len(shingles) or (own := int(set_id(shingles))) in done:
                    continue
                done.add(own)
                for band in bands(len(shingles)):
                    found = sketch(shingles, band)
                    often = member(found, common)
                    order = np.lexsort((found, often))[:len(shingles) // 3 + 1]
                    words.append(found[order])
                    owners.append(np.full(len(order), own, dtype=np.int64))
                    sizes.append(np.full(len(order), len(shingles), dtype=np.int32))
                    scores.append(np.where(often[order], often.sum(), -1).astype(np.int32))
                    rares.append(np.where(often[order], (~often).sum(), 0).astype(np.int32))
            if not words:
                continue
            words, owners, sizes, scores, rares = map(np.concatenate, (words, owners, sizes, scores, rares))
            # Common words need no partner from elsewhere: they are dealt out by set.
            by = np.where(scores >= 0, mix(owners.view(np.uint64)), words)
            group = (by % np.uint64(n_groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            cut = lambda x: [part.tobytes() for part in np.split(x[order], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[order][starts]), *(pa.array(cut(x), pa.binary()) for x in (words, owners, sizes, scores, rares))],
                ["part", "words", "owners", "sizes", "scores", "rares"])

    def gather(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        words, owners = join("words", np.uint64), join("owners", np.int64)
        sizes, scores, rares = (join(name, np.int32) for name in ("sizes", "scores", "rares"))
        order = np.lexsort((owners, words))
        words, owners, sizes, scores, rares = (x[order] for x in (words, owners, sizes, scores, rares))
        new = np.concatenate(([True], (words[1:] != words[:-1]) | (owners[1:] != owners[:-1])))
        words, owners, sizes, scores, rares = (x[new] for x in (words, owners, sizes, scores, rares))
        starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        count = np.diff(starts, append=len(words))
        members = np.add.reduceat(mix(owners.view(np.uint64)), starts) + count.astype(np.uint64)
        members = np.where(scores[starts] >= 0, words[starts], members)
        first = np.zeros(len(starts), dtype=bool)
        first[np.unique(members, return_index=True)[1]] = True
        keep = np.repeat(first & (count > 1), count) & (scores < 0) | (scores >= 0)
        group_id = np.where(scores >= 0, words, np.repeat(members, count))
        return pa.table({"group_id": group_id[keep].view(np.int64), "set_id": owners[keep],
                         "size": sizes[keep], "score": scores[keep], "rare": rares[keep]})

    parts = documents.select("text").mapInArrow(
        emit, "part int, words binary, owners binary, sizes binary, scores binary, rares binary")
    # Near copies share words in every part: the same group comes from many of them.
    return parts.groupBy("part").applyInArrow(
        gather, "group_id long, set_id long, size int, score int, rare int").dropDuplicates(["group_id", "set_id"])


def differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Bits in which the short sketches in the rows of two matrices differ."""
    # Parts of a longer sketch fold onto those of a shorter one.
    width = min(x.shape[1], y.shape[1])
    x, y = (np.bitwise_xor.reduce(v.reshape(len(v), -1, width), axis=1) for v in (x, y))
    return np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)


def possible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids that their short sketches do not rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [pc.binary_length(batch.column(i)).to_numpy() for i in (3, 4)]
            differ = np.zeros(len(batch), dtype=np.int64)
            for long, short in set(zip(*(x.tolist() for x in lengths))):
                rows = (lengths[0] == long) & (lengths[1] == short)
                x, y = (np.frombuffer(b"".join(batch.column(i).filter(pa.array(rows)).to_pylist()), np.uint64)
                        for i in (3, 4))
                differ[rows] = differing(x.reshape(-1, long // 8), y.reshape(-1, short // 8))
            # A similarity of s leaves (1 - s) / (1 + s) of both sizes to the symmetric difference.
            keep = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(keep))

    left = classes.select(F.col("set_id").alias("a"), F.col("bits").alias("x"), F.col("size").alias("size_a"))
    right = classes.select(F.col("set_id").alias("b"), F.col("bits").alias("y"), F.col("size").alias("size_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.expr("size_a + size_b").alias("sizes"), "x", "y")
    return both.mapInArrow(compare, "a long, b long")


def possible_in_groups(members: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of sets of one group but of different components that their sizes and
    sketches do not rule out.

    ``members`` has ``group_id``, ``blocks``, ``set_id``, ``size``, ``rare``, ``component``, ``bits`` and
    ``apart``, whether the set is outside the component of the group's centre. Sets are dealt out
    to a group's ``blocks``, and the sets of a block are compared with the sets apart in each block.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(0), batch.column(1)
            fields = [pa.concat_arrays(both) for both in zip(left.flatten().flatten(), right.flatten().flatten())]
            ids, sizes, rare, component = (x.to_numpy() for x in fields[:4])
            bits, width = fields[4], pc.binary_length(fields[4]).to_numpy() // 8
            data = np.frombuffer(bits.buffers()[2], np.uint64)
            at = np.cumsum(width) - width
            n_left, n_right = (pc.list_value_length(x).to_numpy().astype(np.int64) for x in (left, right))
            i0, j0 = np.cumsum(n_left) - n_left, n_left.sum() + np.cumsum(n_right) - n_right
            run = np.cumsum(n_left * n_right) // COMPARED_PAIRS
            for rows in np.split(np.arange(len(run)), np.flatnonzero(np.diff(run)) + 1):
                count = n_left[rows] * n_right[rows]
                row = np.repeat(rows, count)
                k = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                i, j = i0[row] + k // n_right[row], j0[row] + k % n_right[row]
                total = sizes[i] + sizes[j]
                keep = ((component[i] != component[j])
                        & (100 * np.minimum(sizes[i], sizes[j]) >= SIMILARITY * np.maximum(sizes[i], sizes[j]))
                        # Sets that share no rare word differ in every part with a rare word of either.
                        & ((100 + SIMILARITY) * np.maximum(rare[i], rare[j]) <= (100 - SIMILARITY) * total))
                i, j = i[keep], j[keep]
                for wide, narrow in set(zip(width[i].tolist(), width[j].tolist())):
                    same = np.flatnonzero((width[i] == wide) & (width[j] == narrow))
                    for some in np.array_split(same, len(same) * max(wide, narrow) // (8 * COMPARED_PAIRS) + 1):
                        x, y = i[some], j[some]
                        differ = differing(data[at[x][:, None] + np.arange(wide)], data[at[y][:, None] + np.arange(narrow)])
                        near = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (sizes[x] + sizes[y])
                        x, y = ids[x[near]], ids[y[near]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    blocks = members.groupBy("group_id", "blocks", F.expr("pmod(xxhash64(set_id), blocks)").alias("block")).agg(
        F.max("apart").alias("apart"), F.collect_list(F.struct(
            "set_id", F.col("size").cast("long"), F.col("rare").cast("long"), "component", "bits", "apart")).alias("sets"))
    others = F.expr("filter(sets, x -> x.apart)").alias("others")
    single = blocks.where("blocks = 1 and apart").select("sets", others)
    several = blocks.where("blocks > 1")
    crossed = several.select("group_id", "sets").join(several.where("apart").select("group_id", others), "group_id").select("sets", "others")
    return single.union(crossed).mapInArrow(compare, "a long, b long").distinct()


def linked(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose whole sets are similar enough."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= SIMILARITY * (len(both) - same))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = classes.join(named, "set_id").select("set_id", "of")
    texts = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("of")).select("set_id", "text")
    sets = cut_lineage(texts.mapInArrow(pack, "set_id long, shingles binary").dropDuplicates(["set_id"]), "shingle-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return cut_lineage(both.mapInArrow(verify, "a long, b long"), "shingle-links")


def similar_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links."""
    profiled = cut_lineage(profiles(documents), "shingle-profiles")
    own = profiled.where("size is not null")
    n_documents, n_shingles = own.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    common = common_words(profiled, n_documents)
    groups = cut_lineage(shared_words(documents, common, n_shingles // 2 // GROUP_WORDS + 8), "shingle-groups")
    classes = cut_lineage(own.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("of"), F.first("size").alias("size"), F.first("bits").alias("bits")), "shingle-classes")

    # Sets that share no rare word differ in every part with a rare word of either.
    close = F.expr(f"100 * least(size, size_b) >= {SIMILARITY} * greatest(size, size_b) and "
                   f"{100 + SIMILARITY} * greatest(rare, rare_b) <= {100 - SIMILARITY} * (size + size_b)")
    pair = [F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")]
    centres = groups.groupBy("group_id").agg(
        F.max(F.struct("score", "set_id", "size", "rare")).alias("c"), F.ceil(F.count("*") / BLOCK).alias("blocks")).select(
        "group_id", "blocks", F.col("c.set_id").alias("b"), F.col("c.size").alias("size_b"), F.col("c.rare").alias("rare_b"))
    first = groups.join(centres, "group_id").where("set_id != b").where(close).select(*pair).distinct()
    tried = cut_lineage(possible(first, classes), "shingle-pairs")
    links = linked(tried, classes, documents)
    reached = connected_components(links, "shingle-components")

    hubs = centres.join(reached.withColumnRenamed("node", "b"), "b", "left").select(
        "group_id", "blocks", F.coalesce("component", "b").alias("hub"))
    members = (groups.join(reached.withColumnRenamed("node", "set_id"), "set_id", "left").join(hubs, "group_id")
               .withColumn("component", F.coalesce("component", "set_id")).withColumn("apart", F.expr("component != hub"))
               .join(classes.select("set_id", "bits"), "set_id"))
    untried = cut_lineage(possible_in_groups(members).join(tried, ["a", "b"], "left_anti"), "shingle-pairs")
    joined = connected_components(links.union(linked(untried, classes, documents)), "shingle-components")

    placed = own.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "size", F.coalesce("component", "set_id").alias("component"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
