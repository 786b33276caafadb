"""License notices against brute force. All texts are made up for the tests, apart from the notices."""

from __future__ import annotations

import random
import re

import pytest

from deflator.llm import jobs, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def basic_places(text):
    own = words_of(text)
    return sorted((i, label) for phrase, label in license_scan.PHRASES.items()
                  for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split())


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    pool = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "MIT", "é", "code"]
    mixed = [r.choice([" ", "-", ", ", "\n"]).join(r.choices(pool, k=r.randrange(400))) for _ in range(60)]
    return [None, "", " \n", "mit", "Released under the MIT License.", "Apache License, Version 2.0",
            "CC-BY-NC cc by\tnc", "under the mité license", *mixed, "cc by nc " * 30000, mixed[0]]


def test_basic_phrases_equal_brute_force(spark, texts, tmp_path):
    rows = [(i // 2 if i > 60 else i, text, 1, "x") for i, text in enumerate(texts)]  # some ids occur twice
    documents = spark.createDataFrame(rows, "doc_id long, text string, notice int, stretches string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
           for r in jobs.scan_licenses(spark, str(tmp_path)).collect()]
    want = []
    for doc_id, text, _, _ in rows:
        places = basic_places(text)
        want.append((doc_id, len(words_of(text)), len(places), places[0][0] if places else None,
                     places[-1][0] if places else None, ",".join(sorted({label for _, label in places}))))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_edited_passages_are_found_where_they_stand(spark):
    r = random.Random(6)
    rows, want = [], {}
    for number, (passage, label) in enumerate(license_scan.PASSAGES.items()):
        own = passage.split()
        for _ in range(len(own) // 8):
            own[r.randrange(len(own))] = r.choice(["", "changed", "two words"])
        rows.append((number, " ".join(["before"] * 40 + own + ["after"] * 40)))
        want[number] = label
    half = next(iter(license_scan.PASSAGES)).split()[:20]
    rows.append((100, " ".join(half)))
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = {x.doc_id: {n.label for n in x.notices if not n.basic} for x in found}
    assert {k: v for k, v in labels.items() if v} == {k: {v} for k, v in want.items()}
    places = [n.first_word for x in found for n in x.notices]
    assert all(abs(p - 40) <= 25 for p in places)


def test_no_documents_give_no_rows(spark):
    assert license_scan.license_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
