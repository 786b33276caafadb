"""Mixing document sources to target weights, with built-in Spark expressions only.

The words of every source are packed, document after document, into blocks of a fixed number
of words. The mix is a list of slots; a slot holds one block. Every source gets as many slots
as its target asks for, each slot falls into an output shard independently of the others (so
the number of slots of a source in a shard is a multinomial draw), and a per-source index
permutation says which block a slot takes. A block therefore appears again only after all
blocks of its source have appeared.

Documents without text or without words have size 0 and are never taken. Equal rows count
separately. Sources are ordered by code point, the missing source last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deflator.storage import cut_lineage

#: A word: a run of characters other than the ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words in the mix per word in the input.
SHARE = 1.5
#: Most often that a document may be repeated.
MAX_REPEATS = 2
BLOCK_WORDS = 32
SHARD_SLOTS = 1 << 16
#: Documents per ordered run; runs are numbered by hashes so that no source lies in one task.
RUN_DOCUMENTS = 4096
#: Slots generated by one row.
SLOT_RANGE = 1 << 12
#: Slots made by one task.
TASK_SLOTS = 1_000_000
#: Multipliers of the index permutations: primes far above any likely number of blocks.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549)


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (0 for a missing text)."""
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD))
    return documents.select("doc_id", "source", words.cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its size, and how many words of it the mix should hold.

    The weights repeat over the ordered sources. A target stops at ``max_repeats`` times the
    source's size and the rest is shared again by weight: targets are the smaller of that
    limit and ``level * weight`` for the one level at which they add up to the whole mix.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # Windows without a key: this table has one row per source.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (totals.withColumn("rank", F.row_number().over(order))
              .withColumn("weight", F.element_at(choices, (F.col("rank") - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * float(max_repeats)))
    spent, used = F.coalesce(F.sum("limit").over(fill), F.lit(0.0)), F.coalesce(F.sum("weight").over(fill), F.lit(0.0))
    levels = ranked.withColumn(
        "level", (F.sum("source_size").over(everything) * share - spent) / (F.sum("weight").over(everything) - used))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", "n_docs",
        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def place_documents(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with each document's first word position in its source's word stream.

    Documents are dealt into runs by a hash of their id, so positions come from two short
    running sums: over the runs of a source, and over the documents of a run.
    """
    runs = F.ceil(F.col("n_docs") / RUN_DOCUMENTS)
    dealt = (sizes.withColumn("key", source_key())
             .join(targets.select(source_key().alias("key"), "n_docs"), "key")
             .withColumn("run", F.pmod(F.xxhash64("doc_id"), runs)).drop("n_docs"))
    before = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    run_starts = (dealt.groupBy("key", "run").agg(F.sum("size").alias("run_size"))
                  .select("key", "run", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_start")))
    inside = Window.partitionBy("key", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(run_starts, ["key", "run"])
            .withColumn("start", F.col("run_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("run", "run_start"))


def source_key() -> Column:
    """A join key for ``source`` that also matches missing sources and no others."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def times(number: Column, prime: Column, modulus: Column) -> Column:
    """``number * prime`` modulo ``modulus``, in two steps so that sources of up to 2**46 blocks fit."""
    high, low = F.shiftright(prime, 16), prime.bitwiseAND(F.lit(0xFFFF))
    return F.pmod(F.pmod(number * high, modulus) * 65536 + number * low, modulus)


def draw_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """The slots of the mix: ``key`` (source), ``shard`` of the output, ``slot`` and ``block`` taken."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    per_source = (targets.where("source_size > 0")
                  .select(source_key().alias("key"), blocks.alias("blocks"), "target",
                          F.round(F.col("target") * blocks / F.col("source_size")).cast("long").alias("slots"),
                          F.ceil(F.sum("target").over(Window.partitionBy(F.lit(0))) / (BLOCK_WORDS * SHARD_SLOTS))
                          .alias("shards"))
                  .where("slots > 0"))
    ranges = per_source.withColumn(
        "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOT_RANGE).cast("long"))))
    tasks = int((targets.agg(F.sum("target")).first()[0] or 0) / BLOCK_WORDS // TASK_SLOTS) + 1
    slots = (ranges.repartition(tasks, "key", "first")
             .withColumn("slot", F.explode(F.sequence(
                 F.col("first"), F.least(F.col("first") + SLOT_RANGE, F.col("slots")) - 1))))
    draw = F.xxhash64(F.lit(seed), "key")
    prime = F.element_at(F.array(*[F.lit(p) for p in PRIMES]), (F.pmod(draw, F.lit(len(PRIMES))) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.col("blocks"))
    return slots.select("key", F.pmod(F.xxhash64(F.lit(seed), "key", "slot"), F.col("shards")).alias("shard"), "slot",
                        F.pmod(times(F.pmod(F.col("slot"), F.col("blocks")), prime, F.col("blocks")) + shift, F.col("blocks"))
                        .alias("block"))


def slot_pieces(placed: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The piece of a document that each slot holds: ``shard``, ``slot``, ``block``, the piece's
    ``first`` word in the document and its number of ``words``.

    A piece that no slot takes has one row without shard and slot.
    """
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
    # The hint: Spark takes the slots for as few as the rows they are generated from.
    return (pieces.join(draw_slots(targets, seed).hint("merge"), ["key", "block"], "left")
            .withColumn("first", begin - F.col("start")).withColumn("words", end - begin))


def placed_sources(documents: DataFrame, weights, share: float, max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """The documents' places in their sources' word streams, and the sources' targets."""
    sizes = cut_lineage(document_sizes(documents), "document-sizes")
    targets = cut_lineage(source_targets(sizes, weights, share, max_repeats), "source-targets")
    return place_documents(sizes, targets), targets


def mix_shards(documents: DataFrame, weights=WEIGHTS, share: float = SHARE,
               max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself, by output shard: ``shard``, ``source``, ``slot``, ``block``, and the
    ``doc_id``, ``first`` word and number of ``words`` of every piece in the slot."""
    pieces = slot_pieces(*placed_sources(documents, weights, share, max_repeats), seed)
    return pieces.where("slot is not null").select("shard", "source", "slot", "block", "doc_id", "first", "words")


def mix_sources(documents: DataFrame, weights=WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (both of
    its source) and ``taken``, the words of it that the mix holds, repeats counted."""
    placed, targets = placed_sources(documents, weights, share, max_repeats)
    # Documents with words start at different positions of their source's stream.
    taken = (slot_pieces(placed, targets, seed)
             .groupBy("key", "start").agg(
                 F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.first("size").alias("size"),
                 F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("words"))), F.lit(0)).cast("long").alias("taken")))
    empty = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    per_source = targets.select(source_key().alias("key"), "source_size", "target")
    return (taken.unionByName(empty).join(per_source, "key")
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` as the mix holds them: each row as often as the mix takes its words.

    The whole number of copies is the taken share of the document, rounded up or down by a
    hash of its id in proportion to the remainder. Documents without words stay once.
    """
    mixed = mix_sources(documents, seed=seed).groupBy("doc_id").agg(
        F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    part = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = mixed.select(F.col("doc_id").alias("of"), F.when(F.col("size") == 0, 1).otherwise(
        F.floor(F.col("taken") / F.col("size") + part)).cast("int").alias("copies"))
    # Rows are kept whole, so that their columns may have any names.
    rows = documents.select(F.struct("*").alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("of")))
            .select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*"))
