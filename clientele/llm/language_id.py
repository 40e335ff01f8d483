"""Label the language of every word of a text, and so the languages of mixed texts.

The script of a word's letters leaves few languages to choose from. Each of these scores
the word by its letter triples, and the cheapest path through the text (Viterbi), which
pays for every change of language, labels its spans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, split_of, training_rows
from .text import REMEMBERED_WORDS, alnum_words

#: Where the letters of each script begin; what lies between is of no script listed here.
SCRIPTS = [
    (0x41, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"),
    (0x900, "Devanagari"), (0x980, "other Indic"), (0xE00, "Thai"), (0xE80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"),
    (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
]
_STARTS = [s for s, _ in SCRIPTS]

#: What a change of language costs, in natural logarithms of odds.
SWITCH = 20.0
#: The most that one word can speak for or against a language.
WORD_LIMIT = 5.0
UNKNOWN = "und"
SPANS = "array<struct<first: int, words: int, lang: string>>"


def script_of(word: str) -> str | None:
    """The script of a word's first letter; None without letters."""
    letter = next((c for c in word if c.isalpha()), None)
    return None if letter is None else SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def triples(word: str) -> list[str]:
    word = f"^{word}$"
    return [word[i : i + 3] for i in range(max(1, len(word) - 2))]


class LanguageModel:
    """Scores words from counts of letter triples and scripts by language."""

    def __init__(self, triple_counts: dict[str, dict[str, int]], script_counts: dict[str, dict[str, int]]):
        self.languages = sorted(script_counts)
        known = {t for counts in triple_counts.values() for t in counts}
        self.rows = {t: i for i, t in enumerate(sorted(known))}
        table = np.full((len(self.rows) + 1, len(self.languages)), 0.5)
        for k, lang in enumerate(self.languages):
            for t, n in triple_counts.get(lang, {}).items():
                table[self.rows[t], k] += n
        self.table = np.log(table / table.sum(axis=0)) if self.languages else table
        self.table[-1] = 0  # a triple that no language has shown speaks for none
        used = sorted({s for counts in script_counts.values() for s in counts})
        self.script_rows = {None: len(used)} | {s: i for i, s in enumerate(used)}
        possible = [[script_counts[x].get(s, 0) >= 0.01 * sum(script_counts[x].values()) for x in self.languages] for s in used]
        # one row for each script, one for words without letters, one for scripts that no language uses
        self.possible = np.array([[0.0 if p or not any(row) else -1e9 for p in row] for row in possible] + [[np.nan] * len(self.languages)] + [[0.0] * len(self.languages)])

    def scores(self, words: list[str]) -> np.ndarray:
        """For each word, each language's log odds against the likeliest, from 0 down to -WORD_LIMIT.

        Languages that don't use the word's script get the lowest; NaN stands for a word without letters.
        """
        scripts, rows, starts = [], [], []
        for word in words:
            starts.append(len(rows))
            scripts.append(self.script_rows.get(script_of(word), len(self.possible) - 1))
            rows += [self.rows.get(t, -1) for t in triples(word)]
        scores = np.add.reduceat(self.table[rows], starts, axis=0) + self.possible[scripts]
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """For each word the language on the path with the highest total, less `switch` for each change."""
    n, best = len(scores), int(scores.sum(axis=0).argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    in_two = (gains.max(axis=1) + (gains[-1] - gains).max(axis=1)).max()
    if in_two <= switch and (gains - np.minimum.accumulate(gains, axis=0)).max() <= switch * 2 / 3:
        return np.full(n, best)  # no part gains enough by another language to pay for the changes
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(total)
        leader = total.index(top)
        came.append([leader if top - switch > t else k for k, t in enumerate(total)])
        total = [max(t, top - switch) + r for t, r in zip(total, row, strict=True)]
    path = [total.index(max(total))]
    for before in reversed(came):
        path.append(before[path[-1]])
    return np.array(path[::-1])


def learn_languages(docs: DataFrame, fit_rows: int = 20_000) -> LanguageModel:
    """A model of the languages in `lang`, from the whole texts of about `fit_rows` rows at most.

    Rows without text or language teach nothing.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter[bytes]] = defaultdict(Counter)
        columns = ["lang", "kind", "item", "n"]

        def counted() -> pd.DataFrame:
            found: Counter[tuple[str, str, str]] = Counter()
            for lang, counts in words.items():
                for word, n in counts.items():
                    text = word.decode("utf-8", "replace")
                    if script := script_of(text):
                        found[lang, "script", script] += n
                        for t in triples(text):
                            found[lang, "triple", t] += n
            words.clear()
            return pd.DataFrame([(*k, n) for k, n in found.items()], columns=columns)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words[lang].update(alnum_words(text))
            if sum(map(len, words.values())) > 500_000:
                yield counted()
        yield counted()

    usable = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    text = training_rows(usable, "doc_id", fit_rows).select("lang", F.col("text").cast("binary").alias("text"))
    counts = text.mapInPandas(count, "lang string, kind string, item string, n bigint").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    found: dict[str, dict[str, dict[str, int]]] = {"triple": defaultdict(dict), "script": defaultdict(dict)}
    for r in counts.where("kind = 'script' or n > 1").collect():
        found[r["kind"]][r["lang"]][r["item"]] = r["n"]
    return LanguageModel(found["triple"], found["script"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` and the `spans` of every row's whole `text`.

    The prediction is the language of most words, the score its share of the words that have
    letters. Texts that are null, or without letters, are `und` with score 0, as are all texts
    if the model knows no language. Spans count words from 0; words without letters follow their span.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[bytes, int] = {}
        scores = np.zeros((0, len(model.languages)), np.float32)
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                words = alnum_words(text) if model.languages else []
                if len(numbers) > REMEMBERED_WORDS:
                    numbers.clear()
                if new := [w for w in set(words) if w not in numbers]:
                    if len(numbers) + len(new) > len(scores):
                        scores = np.vstack([scores, np.zeros((len(scores) + len(new), len(model.languages)), np.float32)])
                    scores[len(numbers) : len(numbers) + len(new)] = model.scores([w.decode("utf-8", "replace") for w in new])
                    numbers.update(zip(new, range(len(numbers), len(numbers) + len(new)), strict=True))
                own = scores[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]
                lettered = np.flatnonzero(~np.isnan(own[:, 0])) if words else own[:0]
                if not len(lettered):
                    rows.append((doc_id, UNKNOWN, 0.0, []))
                    continue
                path = best_path(own[lettered].astype(float))
                counts = np.bincount(path)
                starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
                first = [0, *lettered[starts[1:]].tolist()]
                spans = [
                    {"first": a, "words": b - a, "lang": model.languages[path[s]]}
                    for a, b, s in zip(first, [*first[1:], len(words)], starts, strict=True)
                ]
                rows.append((doc_id, model.languages[counts.argmax()], float(counts.max() / len(path)), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score", "spans"])

    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return text.mapInPandas(scan, f"doc_id bigint, lang_pred string, score double, spans {SPANS}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in? Learned from three quarters of those with a known one."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", (split_of(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "spans")
