"""Main text of web pages from host paths on which a host's pages agree.

Every page is read once into text blocks, each with its path of containers: tag and class names
with digits removed, so that one path stands for all pages of a template. A page scores its
containers by text length, link share and tag. Per host, Spark adds up the scores of each path,
and the path with the most votes wins. Each page is then read again and gives the blocks under
its host's winning path. A page without that path, or of a host without votes, uses the winner
of its own scores. The winner is often the largest part of an article only, so unlinked text
around it is added: up to the article or main element that it lies in, or else of the whole page.

A missing page is an empty one; a page without text blocks has an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the article.
DROPPED = frozenset("script style noscript template svg iframe object head title nav header footer aside form button "
                    "select textarea dialog menu canvas".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
#: Elements that can hold an article.
CONTAINERS = frozenset("body main article section div td".split())
#: Open elements that a start tag closes when its end tag was left out.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Class and id words of page parts that are not the article.
ASIDE = re.compile(r"ad|ads|advert\w*|banner|promo\w*|sponsor\w*|sidebar|side|menu|nav\w*|breadcrumbs?|"
                   r"header|masthead|footer|comments?|disqus|replies|respond|cookies?|consent|notice|alert|popup|modal|"
                   r"share|sharing|social|related|recommend\w*|newsletter|subscribe|login|search|pagination|pager|widget|"
                   r"copyright|legal|disclaimer")
#: Those of readers' replies, which can be longer than the article.
REPLIES = frozenset("comment comments disqus replies respond".split())
#: Words by which a name says what its element has or is about, not what it is.
ABOUT = frozenset("has with no without category tag".split())
#: Last words of a name that say nothing about the content.
LAYOUT = frozenset("wrap wrapper container inner outer area list box section block".split())
#: Characters of unlinked text from which a container named like a page part can be the article.
ARTICLE_CHARS = 200
#: Favour of a container's tag in a page's vote.
FAVOUR = {"article": 3.0, "main": 2.0, "section": 1.1, "td": 0.9, "body": 0.5}

#: Tasks over which the pages of one host are spread.
SPREAD = 32

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?i)(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_HIDDEN = re.compile(r"(?i)(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true")
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}


class Block:
    """One block of text with the containers around it, outermost first, and the numbers of those
    that are named like a page part."""

    __slots__ = ("text", "path", "linked", "asides")

    def __init__(self, text: str, path: tuple[tuple[int, str], ...], linked: int, asides: tuple[int, ...]):
        self.text, self.path, self.linked, self.asides = text, path, linked, asides


@lru_cache(1 << 14)
def named_part(label: str) -> str | None:
    """``replies`` or ``aside`` if a class or id is the name of such a page part."""
    found = None
    for name in label.lower().split():
        words = [word for word in re.split(r"[_-]+", name) if word]
        while len(words) > 1 and words[-1] in LAYOUT:
            words.pop()
        if not words or not ABOUT.isdisjoint(words):
            continue
        if words[-1] in REPLIES:
            return "replies"
        if ASIDE.fullmatch(words[0]) or ASIDE.fullmatch(words[-1]):
            found = "aside"
    return found


def without_asides(blocks: list[Block]) -> list[Block]:
    """``blocks`` outside page parts. A part with most of the page's unlinked text is the article."""
    if not any(block.asides for block in blocks):
        return blocks
    sizes: dict[int, int] = {}
    total = 0
    for block in blocks:
        worth = max(0, len(block.text) - 2 * block.linked)
        total += worth
        for part in block.asides:
            sizes[part] = sizes.get(part, 0) + worth
    return [block for block in blocks if all(sizes[part] >= ARTICLE_CHARS and 2 * sizes[part] > total for part in block.asides)]


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page outside parts that are never article text."""
    page = page or ""
    blocks: list[Block] = []
    # Open elements, whether their content is dropped, and the page parts around it.
    stack: list[tuple[str, bool, tuple[int, ...]]] = []
    containers: list[tuple[int, int, str]] = []  # depth, number and general name of open containers
    parts: list[str] = []
    linked = number = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple((n, name) for _, n, name in containers), linked, stack[-1][2] if stack else ()))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        del stack[depth:]
        while containers and containers[-1][0] >= depth:
            containers.pop()

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        dropped = bool(stack) and stack[-1][1]
        text = page[at:token.start() if token else len(page)]
        if text and not dropped:
            parts.append(text)
            if any(tag == "a" for tag, _, _ in stack[-3:]):
                linked += len(text)
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in BLOCKS:
            end_block()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in CLOSES and stack and stack[-1][0] in CLOSES[tag]:
            close(len(stack) - 1)
            dropped = bool(stack) and stack[-1][1]
        if tag in VOID:
            continue
        names = {k.lower(): (a or b or c) for k, a, b, c in _NAMES.findall(token[3])} if "=" in token[3] else {}
        label = " ".join(names.values())
        part = named_part(label) if label and tag not in ("html", "body", "article", "main") else None
        dropped = (dropped or tag in DROPPED or part == "replies" or bool(part and tag not in CONTAINERS)
                   or bool(token[3] and _HIDDEN.search(token[3])))
        if token[3].rstrip().endswith("/") and tag not in BLOCKS:
            continue
        asides = stack[-1][2] if stack else ()
        if tag in CONTAINERS and not dropped:
            number += 1
            if part:
                asides += (number,)
            kind = ".".join([tag, *sorted(re.sub(r"[\d/]+", "", names.get("class", "")).split())])
            containers.append((len(stack), number, kind))
        stack.append((tag, dropped, asides))
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.start() if end else len(page)
    end_block()
    return without_asides(blocks)


def path_scores(blocks: list[Block]) -> dict[str, float]:
    """The score of every container path of a page."""
    own: dict[tuple, float] = {}
    for block in blocks:
        worth = max(0.0, len(block.text) - 2.0 * block.linked)
        for depth in range(1, len(block.path) + 1):
            # Text in a nested container speaks less for the outer ones.
            own[block.path[:depth]] = own.get(block.path[:depth], 0.0) + worth * 0.9 ** (len(block.path) - depth)
    scores: dict[str, float] = {}
    for path, worth in own.items():
        name = "/".join(kind for _, kind in path)
        scores[name] = max(scores.get(name, 0.0), worth * FAVOUR.get(path[-1][1].split(".")[0], 1.0))
    return scores


def text_under(blocks: list[Block], winner: str | None) -> str:
    """The text of the blocks under a path, or under the page's own best one if it has none there,
    with the unlinked text around them."""
    under = lambda block, name: "/".join(kind for _, kind in block.path[:name.count("/") + 1]) == name
    if not winner or not any(under(block, winner) for block in blocks):
        scores = path_scores(blocks)
        winner = max(scores, key=lambda name: (scores[name], name), default=None)
    if winner is None:
        return "\n".join(block.text for block in blocks)
    kinds = winner.split("/")
    marked = [i for i, kind in enumerate(kinds) if kind.split(".")[0] in ("article", "main")]
    scope = "/".join(kinds[:marked[-1] + 1]) if marked else None
    return "\n".join(block.text for block in blocks if under(block, winner) or (
        (scope is None or under(block, scope)) and len(block.text) > 2 * block.linked))


def host(url: str = "url"):
    """The host of a URL in lower case; missing if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its winning ``path``: each page gives its best path one vote, by its share."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                scores = path_scores(read_blocks(page))
                total = sum(scores.values())
                for path, score in scores.items():
                    if total > 0:
                        votes[name, path] = votes.get((name, path), 0.0) + score / total
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 pa.array(list(votes.values()), pa.float64())], ["host", "path", "votes"])

    votes = pages.select(host().alias("host"), "html").mapInArrow(vote, "host string, path string, votes double")
    return (votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
            .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(read_blocks(page), path)
                     for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    winners = host_paths(pages).select(F.col("host").alias("of"), "path", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("share"))
    named = (pages.select("page_id", "url", "html").withColumn("host", host())
             .withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD))))
    return (named.join(winners, (F.col("host") == F.col("of")) & (F.col("part") == F.col("share")), "left").select("page_id", "url", "html", "path")
            .mapInArrow(extract, "page_id long, url string, text string"))
