"""Trie of the openings that conversations share.

A node stands for one sequence of first turns (role and text), the root for none. Chains of nodes
with a single child are kept as one edge. An edge is found by the hash of its prefix at one depth,
its handle: the depth inside the edge that the highest power of two divides. A search over the
depths of a conversation that always tries such a depth next therefore needs one lookup for every
binary digit of its length, and ends at the edge where the conversation leaves the trie.

Conversations are inserted in batches: all of them look up where they leave, the longest one of
those that go on with the same turn from there gets an edge, and the others try again below it.
Every lookup is a join. Conversations with equal turns are inserted once, with their number. The
totals of a subtree are sums over the conversations in it, so that no step walks the trie level
by level. Only hashes and text lengths are shuffled (16 and 8 bytes a turn), not texts.

A missing role or text counts as empty. Conversations without turns belong to the root alone. Turns
of one conversation with equal places are ordered by hash. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deflator.storage import cut_lineage

PATH = "array<struct<node: binary, upto: long>>"
_PATH = pa.list_(pa.struct([("node", pa.binary()), ("upto", pa.int64())]))
#: Hash of no turns.
_ROOT = b""


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for turns in batch["turns"]:
            node, upto, path = b"", 0, []
            for turn in turns.as_py():
                if turn["content"] is not None:
                    node = hashlib.blake2b(node + turn["content"], digest_size=16).digest()
                    upto += turn["size"]
                    path.append({"node": node, "upto": upto})
            paths.append(path)
        yield pa.record_batch([batch["conv_id"], pa.array(paths, _PATH)], ["conv_id", "path"])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation: for each of its turns the hash of all turns
    up to it, and their code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    slim = turns.select("conv_id", F.struct(
        F.col("place").cast("long").alias("place"), content.alias("content"), F.length(text).cast("long").alias("size")).alias("turn"))
    none = conversations.select("conv_id", F.lit(None).cast(slim.schema["turn"].dataType).alias("turn"))
    lists = slim.union(none).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return lists.mapInArrow(_prefixes, lists.select("conv_id", F.lit(None).cast(PATH).alias("path")).schema)


def _node(path: str, depth: Column) -> Column:
    """Hash at a depth of a path; the root's at 0, none beyond its end."""
    return F.when(depth == 0, F.lit(_ROOT)).otherwise(F.get(path, (depth - 1).cast("int"))["node"])


def _fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return F.expr(f"shiftleft(shiftright({high}, length(bin({low} ^ {high})) - 1), length(bin({low} ^ {high})) - 1)")


def _exits(waiting: DataFrame, edges: DataFrame, digits: int) -> DataFrame:
    """Adds how many turns of each conversation the trie has (``leaves``), and the edge it leaves."""
    handles = edges.select(
        F.col("low").alias("from"), F.col("high").alias("to"), F.col("node").alias("bottom"),
        F.get("steps", (_fattest("low", "high") - F.col("low") - 1).cast("int"))["node"].alias("handle"))
    found = waiting.withColumn("top", F.col("length"))
    for _ in range(digits):
        asked = found.withColumn("asked", F.when(F.col("leaves") < F.col("top"), _fattest("leaves", "top")))
        joined = asked.join(handles, _node("path", F.col("asked")) == F.col("handle"), "left")
        whole = _node("path", F.col("to")) == F.col("bottom")
        found = joined.select(
            *waiting.drop("leaves").columns,
            F.when(F.col("handle").isNull(), F.col("leaves")).when(whole, F.col("to")).otherwise(F.col("from")).alias("leaves"),
            F.when(F.col("asked").isNull() | whole, F.col("top")).when(F.col("handle").isNull(), F.col("asked") - 1)
            .otherwise(F.col("from")).alias("top"))
    below = edges.select(F.col("steps")[0]["node"].alias("first"), "steps", F.col("high").alias("to"), F.col("node").alias("edge"))
    joined = found.join(below, _node("path", F.col("leaves") + 1) == F.col("first"), "left")
    same = F.filter("steps", lambda step, i: step["node"] == F.get("path", (F.col("leaves") + i).cast("int"))["node"])
    leaves = F.col("leaves") + F.when(F.col("steps").isNull(), 0).otherwise(F.size(same))
    return joined.select(*waiting.drop("leaves").columns, leaves.cast("long").alias("leaves"), "edge")


def _edge(path: str, low: Column, high: Column) -> list[Column]:
    """Columns of the edge between two depths of a path."""
    return [_node(path, low).alias("up"), low.alias("low"), high.alias("high"), _node(path, high).alias("node"),
            F.when(low == 0, 0).otherwise(F.get(path, (low - 1).cast("int"))["upto"]).cast("long").alias("before"),
            F.slice(path, (low + 1).cast("int"), (high - low).cast("int")).alias("steps")]


def _split(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Edges cut at every depth where a conversation leaves or ends inside them."""
    cuts = exits.where("edge is not null").groupBy("edge").agg(F.collect_set("leaves").alias("cuts"))
    bounds = F.array_sort(F.array_distinct(F.concat(F.array("low", "high"), F.coalesce("cuts", F.array().cast("array<long>")))))
    pieces = edges.join(cuts, F.col("edge") == F.col("node"), "left").withColumn("bounds", bounds).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("bounds") - 1)).alias("piece"))
    start, stop = F.col("bounds")[F.col("piece") - 1], F.col("bounds")[F.col("piece")]

    def at(depth: Column, what: str) -> Column:
        return F.get("steps", (depth - F.col("low") - 1).cast("int"))[what]

    return pieces.select(
        F.when(start == F.col("low"), F.col("up")).otherwise(at(start, "node")).alias("up"),
        start.alias("low"), stop.alias("high"), at(stop, "node").alias("node"),
        F.when(start == F.col("low"), F.col("before")).otherwise(at(start, "upto")).alias("before"),
        F.slice("steps", (start - F.col("low") + 1).cast("int"), (stop - start).cast("int")).alias("steps"))


def build_edges(ends: DataFrame) -> DataFrame:
    """The edges of the trie of ``ends`` (distinct ``conv_id``, ``length`` and ``path``)."""
    waiting = ends.select("conv_id", "length", "path", F.lit(0).cast("long").alias("leaves")).where("length > 0")
    digits = (waiting.agg(F.max("length")).first()[0] or 0).bit_length()
    edges = waiting.select(*_edge("path", F.col("leaves"), F.col("length"))).limit(0)
    while digits:
        exits = cut_lineage(_exits(waiting, edges, digits), "trie-exits")
        onward = exits.where("leaves < length")
        chosen = onward.groupBy(_node("path", F.col("leaves") + 1).alias("next")).agg(
            F.max_by("conv_id", F.struct("length", "conv_id")).alias("chosen")).select("chosen")
        added = onward.join(chosen, F.col("conv_id") == F.col("chosen"), "left_semi")
        edges = cut_lineage(_split(edges, exits).union(
            added.select(*_edge("path", F.col("leaves"), F.col("length")))), "trie-edges")
        waiting = onward.join(chosen, F.col("conv_id") == F.col("chosen"), "left_anti").drop("edge")
        if waiting.isEmpty():
            break
    return edges


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that follow each other with one end, joined by commas."""
    last, digest = None, None
    for batch in batches:
        done = []
        for end, conv_id in zip(batch["end"].to_pylist(), batch["conv_id"].to_pylist()):
            if end != last:
                done += [] if last is None else [(last, digest.hexdigest())]
                last, digest = end, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                              ["end", "ends_sha256"])
    if last is not None:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["end", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``turns`` (``conv_id``, ``place``, ``role``, ``text``).

    ``conversations`` lists the ``conv_id`` of all conversations, also those without turns; repeats
    don't matter. A node has its smallest member ``conv_id``, its ``depth``, its parent's smallest member,
    the number of members, children and childless nodes below it, ``saved_tokens`` (code points that
    members need not repeat, in its whole subtree), and a digest of the members that end there.
    """
    paths = cut_lineage(conversation_paths(turns, conversations), "trie-paths").withColumn("length", F.size("path").cast("long"))
    paths = paths.withColumn("end", _node("path", F.col("length")))
    ends = cut_lineage(paths.groupBy("end", "length").agg(
        F.count("*").alias("convs"), F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path")), "trie-ends")
    edges = build_edges(ends)
    digests = paths.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(
        _id_digests, "end binary, ends_sha256 string")

    children = edges.groupBy("up").agg(F.count("*").alias("children"))
    known = ends.join(children, F.col("end") == F.col("up"), "left")
    root = F.array(F.struct(F.lit(_ROOT).alias("node"), F.lit(0).cast("long").alias("upto")))
    passed = known.select(
        F.col("conv_id").alias("member"), "convs", F.col("children").isNull().cast("long").alias("leaf"),
        F.when(F.col("length") == 0, 0).otherwise(F.get("path", (F.col("length") - 1).cast("int"))["upto"]).cast("long").alias("size"),
        F.inline(F.concat(root, "path")))
    nodes = edges.select(F.col("node").alias("id")).union(ends.select(F.lit(_ROOT).alias("id")).limit(1))
    members = cut_lineage(passed.join(nodes, F.col("node") == F.col("id")).drop("id"), "trie-members")
    totals = members.groupBy("node").agg(
        F.min("member").alias("conv_id"), F.sum("convs").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("convs") * F.col("size")).alias("text"))
    # Text of each node counts once, for its smallest member: what a member shares with smaller ones is not its own.
    shared = F.max(F.when(F.col("conv_id") != F.col("member"), F.col("upto")).otherwise(0))
    own = members.join(totals.select("node", "conv_id"), "node").groupBy("member").agg(
        shared.alias("shared"), (F.max("size") - shared).alias("own"))
    once = members.select("node", "member").join(own, "member").groupBy("node").agg(
        F.sum("own").alias("once"), F.min_by("shared", "member").alias("shared"))
    stats = cut_lineage(
        totals.join(once, "node").join(children.withColumnRenamed("up", "node"), "node", "left").join(
            digests.withColumnRenamed("end", "node"), "node", "left").select(
            "node", "conv_id", "n_convs", F.coalesce("children", F.lit(0)).alias("children"), "n_leaves",
            (F.col("text") - F.col("once") - F.col("shared")).alias("repeated"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")), "trie-stats")

    top = stats.where(F.col("node") == F.lit(_ROOT)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(stats.schema["conv_id"].dataType).alias("parent_conv_id"),
        "n_convs", F.col("children").alias("n_children"), "n_leaves", F.col("repeated").alias("saved_tokens"), "ends_sha256")
    parents = stats.select(F.col("node").alias("up"), F.col("conv_id").alias("parent"))
    steps = edges.join(stats, "node").join(parents, "up").select("*", F.posexplode("steps").alias("step", "turn"))
    before = F.when(F.col("step") == 0, F.col("before")).otherwise(F.get("steps", F.col("step") - 1)["upto"])
    depth = F.col("low") + F.col("step") + 1
    last = depth == F.col("high")
    return top.union(steps.select(
        "conv_id", depth, F.when(F.col("step") == 0, F.col("parent")).otherwise(F.col("conv_id")), "n_convs",
        F.when(last, F.col("children")).otherwise(1), "n_leaves", F.col("repeated") - (F.col("n_convs") - 1) * before,
        F.when(last, F.col("ends_sha256")).otherwise(F.sha2(F.lit(b""), 256))))
