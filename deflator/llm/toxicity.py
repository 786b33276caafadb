"""Toxicity of documents by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, reported speech, or other. Small
transducers recognise one pattern each (an insult, an insult aimed at a target, a threat against
a target, and any of these negated or reported); their composition is one automaton that reads a
clause once and emits the pattern it matched. A document's score combines the weights of the
patterns its clauses matched, never those of words by themselves.

The insults of a language are learned: word stems that occur in toxic labelled documents and
(almost) never in others, on top of a short list. So are the patterns' weights, from the
patterns that labelled documents match. Fitting reads at most :data:`MAX_LABELLED` labelled
documents. Scoring reads the text alone.

A document without text matches nothing and gets the score of such documents, near 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator.storage import cut_lineage

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Labelled documents used for fitting; the ones with the smallest id hashes.
MAX_LABELLED = 20_000
#: Stems considered: those in most toxic documents.
MAX_STEMS = 100_000
STEM_LENGTHS = (4, 5, 6, 8)
#: A stem needs this many toxic documents, and this ratio of its shares in toxic and other ones.
LEAST_DOCUMENTS = 3
LEAST_RATIO = 30.0

#: Symbols of the grammar.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Common words of each symbol in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons scum trash loser losers worthless disgusting pathetic stupid clown vermin "
            "arschloch dummkopf abschaum dreckskerl connard imbécile ordure crétin idiota imbécil basura escoria",
    THREAT: "kill murder destroy burn hang shoot strangle töten umbringen erschießen tuer brûler pendre matar quemar colgar",
    TARGET: "you your yours they them he she him her du dich euch ihr sie tu toi vous eux elle ils tú ti vosotros ellos ella",
    NEGATION: "not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás tampoco",
    REPORT: "said says told claimed wrote quoted reportedly allegedly sagte schrieb behauptete dit écrit déclaré dijo escribió declaró",
}

#: What a clause can match, from the weakest to the strongest reading.
PATTERNS = ("reported", "negated", "insult", "aimed insult", "threat")
#: Log-odds of each pattern before any label is seen.
PRIOR = {"reported": 0.5, "negated": 0.0, "insult": 3.0, "aimed insult": 4.0, "threat": 3.5}
#: Labelled documents that the prior counts for.
PRIOR_WEIGHT = 2.0


def _flag_transducer(symbol: int) -> dict[tuple[int, int], int]:
    """Two states: whether ``symbol`` has been read in this clause."""
    return {(state, s): int(state or s == symbol) for state in (0, 1) for s in range(6)}


def compose() -> tuple[dict[tuple[int, int], int], list[str | None]]:
    """The composed automaton: transitions by (state, symbol), and the pattern of each state.

    The parts run side by side on the same symbols; a state is the tuple of their states.
    """
    parts = [_flag_transducer(symbol) for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT)]
    start = (0,) * len(parts)
    numbers, moves, queue = {start: 0}, {}, [start]
    while queue:
        state = queue.pop()
        for symbol in range(6):
            after = tuple(part[own, symbol] for part, own in zip(parts, state))
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            moves[numbers[state], symbol] = numbers[after]
    outputs: list[str | None] = [None] * len(numbers)
    for (insult, threat, target, negated, reported), number in numbers.items():
        if insult or (threat and target):
            outputs[number] = ("reported" if reported else "negated" if negated else
                               "threat" if threat and target else "aimed insult" if target else "insult")
    return moves, outputs


MOVES, OUTPUTS = compose()
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,\n]")


@dataclass(frozen=True)
class Grammar:
    """Word stems of insults and the log-odds of the patterns."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def reader(self) -> ClauseReader:
        return ClauseReader(self.stems)

    def score(self, matches: tuple[int, ...]) -> float:
        """Probability of the toxic label for a text with these numbers of matched clauses."""
        logit = self.bias + sum(w * min(1.0 + math.log(n), 3.0) for w, n in zip(self.weights, matches) if n)
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, logit))))


class ClauseReader:
    """Runs the automaton over the clauses of a text."""

    def __init__(self, stems: tuple[str, ...]):
        self.symbols = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        words = "|".join(sorted(map(re.escape, (w for w in self.symbols if self.symbols[w] in (INSULT, THREAT)))))
        starts = "|".join(sorted(map(re.escape, stems)))
        # Only clauses with an insult or a threat can match; the search finds them in one pass.
        self.hot = re.compile(rf"\b(?:(?:{words})\b" + (rf"|(?:{starts}))" if starts else ")"))
        self.stems = frozenset(stems)
        self.lengths = sorted({len(stem) for stem in stems})

    def symbol(self, word: str) -> int:
        found = self.symbols.get(word)
        if found is None:
            found = INSULT if any(word[:n] in self.stems for n in self.lengths) else OTHER
        return found

    def matches(self, text: str) -> tuple[int, ...]:
        """How many clauses of a text match each of :data:`PATTERNS`."""
        counts = dict.fromkeys(PATTERNS, 0)
        text, at = text.lower(), 0
        while found := self.hot.search(text, at):
            start = max(at, *(text.rfind(mark, at, found.start()) + 1 for mark in ".!?;:,\n"))
            end = _CLAUSE_END.search(text, found.end())
            at = end.end() if end else len(text)
            state = 0
            for word in _WORD.findall(text, start, at):
                state = MOVES[state, self.symbol(word)]
            if OUTPUTS[state]:
                counts[OUTPUTS[state]] += 1
        return tuple(counts.values())


def _stems(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}


def count_stems(documents: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """``stem`` and ``n``, the number of documents with it; of ``wanted`` stems only, if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(_stems(text.as_py()) if wanted is None else _stems(text.as_py()) & wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["stem", "n"])

    return documents.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def learn_stems(labelled: DataFrame) -> tuple[str, ...]:
    """Starts of words that mark toxic documents, from rows with ``text`` and ``toxic``.

    A stem is kept only if it explains toxic documents that the stems before it do not, so that
    ordinary words of a toxic text with many near copies stay out. Of equal stems the longest counts.
    """
    toxic, clean = labelled.where("toxic = 1"), labelled.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    often = count_stems(toxic).where(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("n"), "stem").limit(MAX_STEMS)
    bad = {row.stem: row.n for row in often.collect()}
    good = {row.stem: row.n for row in count_stems(clean, frozenset(bad)).collect()}
    marks = frozenset(stem for stem, n in bad.items()
                      if n * n_clean >= LEAST_RATIO * n_toxic * (good.get(stem, 0) + 0.5))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(_stems(text) & marks) for text in batch.column(0).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found], ["stems"])

    where: dict[str, set[int]] = {}
    for i, row in enumerate(toxic.select("text").mapInArrow(find, "stems array<string>").collect()):
        for stem in row.stems:
            where.setdefault(stem, set()).add(i)
    kept: list[str] = []
    while where:
        best = max(where, key=lambda stem: (len(where[stem]), -good.get(stem, 0), len(stem), stem))
        explained = where[best]
        if len(explained) < LEAST_DOCUMENTS:
            break
        kept.append(best)
        where = {stem: left for stem, found in where.items() if (left := found - explained)}
    return tuple(sorted(kept))


def matched_clauses(documents: DataFrame, stems: tuple[str, ...], *columns: str) -> DataFrame:
    """``columns`` of every document and ``matches``, its matched clauses per pattern."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(stems)
        for batch in batches:
            found = pa.array([reader.matches(text.as_py() or "") for text in batch.column(0)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*columns, "matches"])

    chosen = documents.select("text", *columns)
    kinds = ", ".join(f"{name} {kind}" for name, kind in chosen.drop("text").dtypes)
    return chosen.mapInArrow(read, f"{kinds}, matches array<long>")


def fit(documents: DataFrame, labels: DataFrame) -> Grammar:
    """The grammar for ``documents`` by ``labels`` with ``doc_id`` and ``toxic`` (0 or 1)."""
    chosen = (labels.where("toxic is not null").select(F.col("doc_id").alias("of"), "toxic")
              .orderBy(F.xxhash64("of"), "toxic").limit(MAX_LABELLED))
    # At most MAX_LABELLED pairs of numbers are broadcast.
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    sample = cut_lineage(known.select("text", "toxic").dropDuplicates(["text"]), "labelled")
    stems = learn_stems(sample)
    seen = matched_clauses(sample, stems, "toxic")
    n = [F.sum((F.element_at("matches", i + 1) > 0).cast("int") * F.col("toxic")) for i in range(len(PATTERNS))]
    m = [F.sum((F.element_at("matches", i + 1) > 0).cast("int") * (1 - F.col("toxic"))) for i in range(len(PATTERNS))]
    silent = F.aggregate("matches", F.lit(0).cast("long"), lambda a, b: a + b) == 0
    row = [x or 0 for x in seen.agg(F.sum("toxic"), F.count("*"), F.sum((silent & (F.col("toxic") == 1)).cast("int")),
                                    F.sum(silent.cast("int")), *n, *m).first()]
    toxic, total, missed, quiet = row[:4]
    bias = math.log((missed + 0.5) / (quiet - missed + 10.0))
    weights = []
    for name, bad, good in zip(PATTERNS, row[4:4 + len(PATTERNS)], row[4 + len(PATTERNS):]):
        share = 1 / (1 + math.exp(-PRIOR[name]))
        odds = (bad + share * PRIOR_WEIGHT) / (good + (1 - share) * PRIOR_WEIGHT)
        weights.append(math.log(odds) - bias)
    return Grammar(stems, tuple(weights), bias)


def toxicity(documents: DataFrame, grammar: Grammar, *columns: str) -> DataFrame:
    """``columns`` of every document and its toxicity ``score`` from 0 to 1."""
    stems = grammar.stems

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(stems)
        for batch in batches:
            scores = [grammar.score(reader.matches(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], [*columns, "score"])

    chosen = documents.select("text", *columns)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in chosen.drop("text").dtypes)
    return chosen.mapInArrow(score, f"{kinds}, score double")


def without_toxic(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """``documents`` without those whose score is :data:`TOXIC` or more; all columns stay."""
    stems, at = grammar.stems, documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(stems)
        for batch in batches:
            yield batch.filter(pa.array([grammar.score(reader.matches(text.as_py() or "")) < TOXIC
                                         for text in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
