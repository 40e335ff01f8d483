"""Find abusive terms in whole texts, misspelled ones too, and tell abuse from quotation.

The lexicon is learned from labelled documents: terms, and stems of at least three terms,
that only toxic ones use and others at most quote. It is kept as a trie; one automaton walks the trie and the
allowed spelling errors at once and remembers each step, so that most words are refused
after a few letters. Marks of quotation in the text around a hit lower what the hit counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, labels, split_of, training_rows
from .text import REMEMBERED_WORDS, WordHashes, alnum_words

#: Letters on either side of a hit that decide whether it is quoted.
CONTEXT = 80
#: What any quotation begins with.
MARK = re.compile('"|>|“|”|„|«|»'.encode())
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Chance that a text is toxic, before there is any evidence: by errors in spelling, in speech and in quotation.
PRIOR = {(0, False): 0.8, (1, False): 0.4, (2, False): 0.3, (0, True): 0.2, (1, True): 0.1, (2, True): 0.1}
PRIOR_WEIGHT = 4
#: Score of a text without any hit.
CLEAN = 0.01

HIT = "struct<term: string, entry: string, errors: int, quoted: boolean>"


class Entry(NamedTuple):
    text: str
    is_stem: bool = False
    errors: int = 0  # as many letters may be wrong, missing or too many


def entry(text: str, sure: bool = True) -> Entry:
    """A term; long ones that the labels leave no doubt about may be misspelled."""
    return Entry(text, False, sure * ((len(text) >= 5) + (len(text) >= 10)))


class TermMatcher:
    """The lexicon's trie intersected with Levenshtein automata, made deterministic step by step."""

    def __init__(self, entries: list[Entry]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[Entry | None] = [None]
        self.allowed = [0]  # the most errors that any entry below a node allows
        for entry in sorted(entries):
            node = 0
            for c in entry.text:
                self.allowed[node] = max(self.allowed[node], entry.errors)
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.allowed.append(0)
                node = self.children[node][c]
            self.allowed[node] = max(self.allowed[node], entry.errors)
            self.ends[node] = entry
        self.start = self._closed({0: 0})
        self.steps: dict[tuple, dict[str, tuple]] = {}

    def _closed(self, reached: dict[int, int]) -> tuple:
        """With the nodes that letters missing from the word lead to; each with its fewest errors."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            errors = reached[node] + 1
            for child in self.children[node].values():
                if errors <= self.allowed[child] and errors < reached.get(child, 99):
                    reached[child] = errors
                    todo.append(child)
        return tuple(sorted(reached.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        reached: dict[int, int] = {}
        for node, errors in state:
            if errors < self.allowed[node]:
                reached[node] = min(errors + 1, reached.get(node, 99))
            for c, child in self.children[node].items():
                e = errors + (c != letter)
                if e <= self.allowed[child]:
                    reached[child] = min(e, reached.get(child, 99))
        return self._closed(reached)

    def match(self, word: str) -> tuple[Entry, int] | None:
        """The entry that a word is spelled most like, and the errors; a stem matches all words it begins."""
        state, stem = self.start, None
        for letter in word:
            known = self.steps.get(state)
            if known is None:
                if len(self.steps) > 50_000:
                    self.steps.clear()
                known = self.steps[state] = {}
            if letter not in known:
                known[letter] = self._step(state, letter)
            state = known[letter]
            if not state:
                return (stem, 0) if stem else None
            stem = stem or next((self.ends[n] for n, e in state if e == 0 and self.ends[n] and self.ends[n].is_stem), None)
        if stem:
            return stem, 0
        found = [(e, self.ends[n]) for n, e in state if self.ends[n] and not self.ends[n].is_stem and e <= self.ends[n].errors]
        return min(found)[::-1] if found else None


def is_quoted(before: str, after: str) -> bool:
    """Whether a term stands between quotation marks, or in a line that repeats a message."""
    line = before.rpartition("\n")
    if (line[1] or len(before) < CONTEXT) and line[2].lstrip().startswith(">"):
        return True
    if before.count('"') % 2 and '"' in after:
        return True
    return any(
        max((before.rfind(c) for c in opening), default=-1) > max((before.rfind(c) for c in closing), default=-1)
        and any(c in after for c in closing)
        for opening, closing in (("“„", "”"), ("„", "“"), ("«", "»"), ("»", "«"))
    )


def is_quoted_at(text: bytes, start: int, end: int) -> bool:
    """Whether the term at a place of a text is quoted."""
    if not MARK.search(text, max(0, start - CONTEXT), start):
        return False
    before = text[max(0, start - CONTEXT) : start].decode("utf-8", "replace")
    return is_quoted(before, text[end : end + CONTEXT].decode("utf-8", "replace"))


def unquoted_words(text: bytes | None) -> dict[bytes, bytes]:
    """The words that a text uses outside quotations, each with the word before it at one such place."""
    words = alnum_words(text)
    if not words or not MARK.search(text):
        return dict(zip(words, [b"", *words], strict=False))
    found: dict[bytes, bytes] = {}
    before = b""
    for m in WORD.finditer(text):
        word = m[0].lower()
        if word not in found and not is_quoted_at(text, m.start(), m.end()):
            found[word] = before
        before = word
    return found


class TextScanner:
    """Finds a text's hits; each new word is looked up once."""

    def __init__(self, entries: list[Entry]):
        self.matcher = TermMatcher(entries)
        self.seen: set[bytes] = set()
        self.terms: dict[bytes, tuple[Entry, int]] = {}

    def hits(self, text: bytes | None) -> list[tuple[str, str, int, bool]]:
        words = set(alnum_words(text))
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        for word in words - self.seen:
            if found := self.matcher.match(word.decode("utf-8", "replace")):
                self.terms[word] = found
        self.seen |= words
        found = []
        for word in words & self.terms.keys():
            entry, errors = self.terms[word]
            quoted = True
            for m in re.finditer(rb"(?<![0-9A-Za-z\x80-\xff])" + re.escape(word) + rb"(?![0-9A-Za-z\x80-\xff])", text, re.I):
                quoted = quoted and is_quoted_at(text, m.start(), m.end())
            found.append((word.decode("utf-8", "replace"), entry.text, errors, quoted))
        return sorted(found)


def learn_lexicon(labelled: DataFrame, least: int = 8, most: int = 4000) -> list[Entry]:
    """Terms and stems that toxic texts of `text`, `toxic` use and clean ones don't, unless they quote them.

    Uses count by the different words before them, so that copies of a text count once; a term needs `least`.
    At most `most` entries, those with the most such evidence.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, uses = WordHashes(), set()

        def counted() -> pd.DataFrame:
            rows = [(w.decode("utf-8", "replace"), hashes[b] >> 1, toxic) for w, b, toxic in uses]
            uses.clear()
            return pd.DataFrame(rows, columns=["word", "before", "toxic"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                words = alnum_words(text)
                places = dict(zip(words, [b"", *words], strict=False)) if label else unquoted_words(text)  # one place for each word
                uses.update((w, b, bool(label)) for w, b in places.items())
                if len(uses) > 100_000:
                    yield counted()
        yield counted()

    text = labelled.select(F.col("text").cast("binary").alias("text"), F.col("toxic") == 1)
    words = text.toDF("text", "toxic").mapInPandas(count, "word string, before bigint, toxic boolean").distinct()
    words = words.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    starts = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(12))), lambda n: F.col("word").substr(F.lit(1), n))
    telling = (F.col("toxic") >= least) & (F.col("toxic") >= 20 * F.col("clean"))
    terms = words.where(telling & (F.length("word") >= 3)).withColumn("forms", F.lit(0))
    stems = (
        words.where(F.length("word") >= 5)
        .select(F.explode(starts).alias("word"), "toxic", "clean")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") > 0).cast("int").alias("forms"))
        .where(telling & (F.col("forms") >= 3) & (F.col("toxic") >= 2 * least))
    )
    found = terms.unionByName(stems)
    rows = found.orderBy(F.desc("toxic"), "word", "forms").limit(most).collect()
    weight = {r["word"]: r["toxic"] for r in rows if r["forms"]}
    chosen: list[str] = []
    for stem in sorted(weight, key=lambda s: (len(s), s)):
        if any(stem.startswith(s) or s.startswith(stem) for s in chosen):
            continue
        # the longest form that still covers nearly all of the shortest one's terms
        chosen.append(max((s for s in weight if s.startswith(stem) and weight[s] >= 0.95 * weight[stem]), key=len))
    covered = tuple(chosen)
    terms = [r for r in rows if not r["forms"] and not (covered and r["word"].startswith(covered))]
    return [Entry(s, True) for s in chosen] + [entry(r["word"], r["toxic"] >= 3 * least) for r in terms]


def _chance(errors: int, quoted: bool, toxic: int = 0, clean: int = 0) -> float:
    return (toxic + PRIOR_WEIGHT * PRIOR[errors, quoted]) / (toxic + clean + PRIOR_WEIGHT)


def find_terms(docs: DataFrame, entries: list[Entry], keep: str = "doc_id bigint") -> DataFrame:
    """The kept column of every row and the `hits` in its whole `text`; none for null and empty texts."""
    column = keep.split()[0]

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner, names = TextScanner(entries), ("term", "entry", "errors", "quoted")
        for batch in batches:
            hits = [[dict(zip(names, h, strict=True)) for h in scanner.hits(t)] for t in batch["text"]]
            yield pd.DataFrame({column: batch[column], "hits": hits})

    return docs.select(column, F.col("text").cast("binary").alias("text")).mapInPandas(scan, f"{keep}, hits array<{HIT}>")


def learn_toxicity(docs: DataFrame, marks: DataFrame, fit_rows: int = 30_000) -> tuple[list[Entry], dict]:
    """A lexicon, and how often each kind of hit meant a toxic text, from about `fit_rows` labelled rows at most."""
    sample = training_rows(marks.select("doc_id", "toxic").where("toxic is not null"), "doc_id", fit_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    entries = learn_lexicon(labelled)
    kind = ["hit.entry", "hit.errors", "hit.quoted"]
    found = find_terms(labelled, entries, "toxic int").withColumn("kinds", F.array_distinct(F.transform("hits", lambda h: h.dropFields("term"))))
    counts = found.select("toxic", F.explode("kinds").alias("hit")).groupBy(*kind).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows"))
    return entries, {
        (r["entry"], r["errors"], r["quoted"]): _chance(r["errors"], r["quoted"], r["toxic"], r["rows"] - r["toxic"]) for r in counts.collect()
    }


def score_toxicity(docs: DataFrame, entries: list[Entry], chances: dict) -> DataFrame:
    """`doc_id`, `score` from 0 to 1 and `hits` of every row: the score is that of its most telling hit."""

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = lambda h: chances.get((h["entry"], h["errors"], h["quoted"])) or _chance(h["errors"], h["quoted"])
            yield batch.assign(score=[max([CLEAN, *map(chance, hits)]) for hits in batch["hits"]])

    return find_terms(docs, entries).mapInPandas(score, f"doc_id bigint, score double, hits array<{HIT}>")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document abusive? Learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, *learn_toxicity(docs, labels(spark, data_dir)))
    return scored.select(
        "doc_id", (split_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "hits"
    )
