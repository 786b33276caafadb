"""Operators on vectors against brute force, and page texts against pages made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deflator.llm import nearest, page_text, vector_copies
from deflator.llm.components import connected_components

SCHEMA = "id long, label int, vector array<float>"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, tight groups, equal vectors and unusable ones."""
    random = np.random.default_rng(4)
    base = random.standard_normal((300, 16))
    close = base[:40].repeat(3, axis=0) + random.standard_normal((120, 16)) * 0.12
    found = [(i, int(i % 3), v.tolist()) for i, v in enumerate(np.concatenate((base, close, close[:20])).astype(np.float32))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [1.0, 2.0], []]
    return found + [(1000 + 50 * i, 1, v) for i, v in enumerate(odd)] + [(2000, None, found[0][2])]


def cosines(rows):
    usable = [(i, label, np.array(v, dtype=float)) for i, label, v in rows
              if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([v / np.linalg.norm(v) for _, _, v in usable])
    return [i for i, _, _ in usable], [label for _, label, _ in usable], units @ units.T


def test_nearest_equal_brute_force(spark, rows):
    ids, _, cosine = cosines(rows)
    got = {}
    for r in nearest.nearest(spark.createDataFrame(rows, SCHEMA).select("id", "vector"), F.col("id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 50 == 0}
    for query, found in got.items():
        row = cosine[ids.index(query)]
        want = sorted((-round(row[j], 12), i) for j, i in enumerate(ids) if i != query)[:5]
        assert [-score for _, score in found] == pytest.approx([score for score, _ in want])


def test_near_copies_equal_brute_force(spark, rows):
    ids, labels, cosine = cosines(rows)
    root, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}
    for a, i in enumerate(ids):
        for b, j in enumerate(ids[:a]):
            if labels[a] is not None and labels[a] == labels[b] and cosine[a, b] >= 0.93:
                links[i] += 1
                links[j] += 1
                x, y = root[i], root[j]
                root = {k: min(x, y) if v in (x, y) else v for k, v in root.items()}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in root}


def test_components_of_a_long_path(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


@pytest.mark.parametrize("operator", [
    vector_copies.near_copies, lambda df: nearest.nearest(df.select("id", "vector"), F.col("id") % 50 == 0)])
def test_empty_vector_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_page_texts(spark):
    story = "<p>First &amp; only\n paragraph of the story, long enough to win.<p>Second one<br>with a break."
    page = lambda body: f"<html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"
    pages = [
        (1, "http://a.example/1", page(f"<nav><a href='/'>Home</a></nav><div class='story'>{story}</div><div class='comments'>Nice!</div>")),
        (2, "http://a.example/2", page(f"<!-- note --><div class='story'><script>var x='<p>no</p>'</script>{story}</div><footer>(c)</footer>")),
        (3, "https://b.example/x", f"<article><h1>Head</h1>{story}"),
        (4, None, None), (5, "", ""), (6, "http://a.example/3", "plain text only"), (7, "x", "<div class='ad'>Buy</div>"),
    ]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "First & only paragraph of the story, long enough to win.\nSecond one\nwith a break."
    assert got == {1: text, 2: text, 3: f"Head\n{text}", 4: "", 5: "", 6: "plain text only", 7: ""}


@pytest.mark.parametrize("page", [
    "<body><div class=post><h1>Head</h1><p>The lead.</p><div class=entry>{}</div></div><div><a href='/'>All stories</a></div></body>",
    "<body><div class=top><h1>Head</h1></div><div class=lead>The lead.</div><div class=wrap><div class=entry>{}</div></div></body>",
    "<div class='w-1/2'><h1>Head</h1><p>The lead.</p></div><div class='w-1/3'>{}</div>",
    "<main><h1>Head</h1><div>The lead.</div><div class=entry>{}</div></main><div>Outside of the story</div>",
])
def test_head_and_lead_outside_the_largest_part_stay(spark, page):
    story = "A long sentence of the story. " * 40
    pages = spark.createDataFrame([(1, "http://a.example/1", page.format(story))], "page_id long, url string, html string")
    assert page_text.main_texts(pages).first().text == f"Head\nThe lead.\n{story.strip()}"


@pytest.mark.parametrize("start", [
    "<main class='content has-sidebar'>", "<article class='post category-legal'>", "<div class='layout-with-nav'>",
    "<div class='nav-layout'>", "<article class='legal'>", "<div class='post comments-open'>"])
def test_articles_in_containers_that_mention_a_page_part_stay(start):
    story = "A long sentence of the story. " * 40
    tag = start[1:].split()[0]
    page = (f"<body><div class='site-header'>Site</div>{start}<p>{story}</p><div class='sidebar-left'>About us</div>"
            f"<div id='comments'>{'Nice! ' * 900}</div></{tag}><div class='ad-slot'>Buy</div></body>")
    assert page_text.text_under(page_text.read_blocks(page), None) == story.strip()
