"""Finds license notices in texts by voting on diagonals.

Every run of three words of every text is joined to the places where the notices have the same
run. A text that holds a notice collects many matches at one distance between its own and the
notice's places, its diagonal; a word added or lost moves the rest to a neighbouring diagonal, so
neighbours are merged before a stretch is compared word by word. Phrases must stand unchanged;
of a longer passage three quarters of the words, in order, are enough.

Words are runs of letters and digits with A-Z in lower case; every character beyond ASCII counts as
a letter. A missing or empty text has no words and no notices. A repeated row gives a repeated result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deflator.llm import words
from deflator.storage import cut_lineage

RUN = 3
#: Share of a passage's words that a text must hold, in order.
ALIKE = 0.75

#: Phrases that name a license, and the license's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further phrases, for licenses that the list above lacks.
MORE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "cc by sa": "cc-by-sa",
    "under the bsd license": "bsd",
}

#: Passages of public license texts.
PASSAGES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all "
    "copies": "isc",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
    "See the License for the specific language governing permissions and limitations under the "
    "License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at": "mpl-2",
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
# Bytes of a text with every separator as a blank.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[[c for c in range(128) if not (48 <= c < 58 or 65 <= c < 91 or 97 <= c < 123)]] = 32


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


def notices() -> list[tuple[list[str], str, bool, bool]]:
    """Words, label, whether they must stand unchanged, and whether it is a basic phrase."""
    return ([(words_of(text), label, True, True) for text, label in PHRASES.items()]
            + [(words_of(text), label, True, False) for text, label in MORE_PHRASES.items()]
            + [(words_of(text), label, False, False) for text, label in PASSAGES.items()])


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row of each piece of the column, its texts' run hashes, and where each text's end."""
    for row, data, ends in words.chunked(texts):
        hashes, first, _, _ = words.word_hashes(_BYTES[data], ends)
        counts = np.maximum(np.diff(first) - RUN + 1, 0)
        stops = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(stops[-1]) + np.repeat(first[:-1] - stops[:-1], counts)
        yield row, words.run_hashes(hashes, RUN)[at].view(np.int64), stops


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, runs, stops in _runs(batch["text"]):
            lists = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(runs))
            yield pa.record_batch([batch["doc_id"].slice(row, len(lists)), lists], ["doc_id", "runs"])


def _notice_places(spark: SparkSession) -> DataFrame:
    """Every run of every notice: its place, the notice's number, the distance up to which
    diagonals are merged, and how many runs survive the changes that are allowed."""
    rows = []
    for number, (own, _, exact, _) in enumerate(notices()):
        (_, runs, _), = _runs(pa.array([" ".join(own)]))
        slack = 0 if exact else len(own) // 4
        least = len(runs) if exact else max(1, len(runs) - RUN * slack)
        rows += [(int(run), number, place, slack, least) for place, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, notice int, place int, slack int, least int")


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its ``stretches`` (notice, first and last diagonal) with enough matches."""
    runs = documents.select("doc_id", "text").mapInArrow(
        _text_runs, documents.select("doc_id", F.array(F.lit(0).cast("long")).alias("runs")).schema)
    # A few hundred rows, fixed by the lists above.
    places = F.broadcast(_notice_places(documents.sparkSession))
    votes = runs.select("doc_id", F.posexplode("runs").alias("at", "run")).join(places, "run").groupBy(
        "doc_id", "notice", "slack", "least", (F.col("at") - F.col("place")).alias("diagonal")).count()
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(order) > F.col("slack")
    merged = votes.withColumn("far", F.coalesce(far, F.lit(True)).cast("int")).withColumn(
        "stretch", F.sum("far").over(order)).groupBy("doc_id", "notice", "least", "stretch").agg(
        F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.sum("count").alias("votes"))
    return merged.where("votes >= least").groupBy("doc_id").agg(
        F.collect_list(F.struct("notice", "low", "high")).alias("stretches"))


def _in_order(notice: list[str], text: list[str]) -> int:
    """Length of the longest common subsequence, with a bit for every word of the notice."""
    places: dict[str, int] = {}
    for place, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << place
    every = (1 << len(notice)) - 1
    open_ = every
    for word in text:
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & every
    return len(notice) - open_.bit_count()


def _found(text: str, stretches: list[dict], known: list) -> list[dict]:
    """The stretches that hold their notice, with first word, label, share of words and kind."""
    own = words_of(text)
    found = []
    for stretch in stretches:
        notice, label, exact, basic = known[stretch["notice"]]
        first = max(0, stretch["low"])
        part = own[first:stretch["high"] + len(notice)]
        share = float(part == notice) if exact else _in_order(notice, part) / len(notice)
        if share >= (1 if exact else ALIKE):
            found.append({"first_word": first, "n_words": len(part), "label": label, "share": share, "basic": basic})
    return sorted(found, key=lambda f: (f["first_word"], f["label"]))


NOTICE = "struct<first_word: long, n_words: long, label: string, share: double, basic: boolean>"
_NOTICE = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()),
                              ("share", pa.float64()), ("basic", pa.bool_())]))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = notices()
    for batch in batches:
        counts = []
        for _, data, ends in words.chunked(batch["text"]):
            counts.append(np.diff(words.word_hashes(_BYTES[data], ends)[1]))
        found = [[] if not stretches.is_valid else _found(text.as_py() or "", stretches.as_py(), known)
                 for text, stretches in zip(batch["text"], batch["stretches"])]
        yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate(counts or [[]]), pa.int64()),
                               pa.array(found, _NOTICE)], ["doc_id", "n_words", "notices"])


def license_notices(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of every document: each notice's first word, number of
    words, label, share of its words that the text holds, and whether it is one of ``PHRASES``.

    The candidates are written first, so that Spark knows their size when it joins them back.
    """
    documents = documents.select("doc_id", "text")
    joined = documents.join(cut_lineage(candidates(documents), "license-candidates"), "doc_id", "left")
    schema = documents.select("doc_id", F.lit(0).cast("long").alias("n_words"),
                              F.lit(None).cast(f"array<{NOTICE}>").alias("notices")).schema
    return joined.mapInArrow(_verify, schema)
