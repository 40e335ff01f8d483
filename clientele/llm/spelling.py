"""Find words that are probably misspellings of more frequent ones.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Such
words share their first or their last half, so each half brings its words together in one
task. There they stand in a trie that doesn't spell them but counts them: the letters are dealt
to a few groups, and each level branches by how many of a word's letters belong to the next
group. A search walks down with a budget of one letter too many and one too few, which covers
every near word, and compares only the words that it arrives at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import ne

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Runs of Latin letters, A to Z already in lower case.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Letters are dealt to so many groups, by code point.
GROUPS = 8
#: Words counted together in a task before they are passed on.
COUNTED_TOGETHER = 200_000


def lowered(text: str) -> str:
    """The text with A to Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """`word` and `n` of all words with at least `shortest` letters in the whole `text` of every row."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()

        def counted() -> pd.DataFrame:
            rows = pd.DataFrame(counts.items(), columns=["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(w for w in WORD.findall(lowered(text)) if len(w) >= shortest)
                if len(counts) > COUNTED_TOGETHER:
                    yield counted()
        yield counted()

    return docs.select("text").mapInPandas(scan, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(word: str) -> list[int]:
    """How many letters of each group a word has."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return counts


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at:] == b[at + 1 :]


class CountTrie:
    """Words by the number of their letters in one group after the other."""

    def __init__(self, words: Iterable[str]):
        self.root, self.reached = {}, {}
        for word in words:
            node = self.root
            counts = letter_counts(word)
            for n in counts[:-1]:
                node = node.setdefault(n, {})
            node.setdefault(counts[-1], []).append(word)

    def reach(self, counts: tuple[int, ...], surplus: bool, deficit: bool) -> list[str]:
        """Words whose letter counts lie above the given ones by one at most, if a surplus is allowed, and below them likewise."""
        found, open_nodes = [], [(self.root, 0, surplus, deficit)]
        while open_nodes:
            node, level, surplus, deficit = open_nodes.pop()
            if level == GROUPS:
                found += node
                continue
            n = counts[level]
            if n in node:
                open_nodes.append((node[n], level + 1, surplus, deficit))
            if surplus and n + 1 in node:
                open_nodes.append((node[n + 1], level + 1, False, deficit))
            if deficit and n - 1 in node:
                open_nodes.append((node[n - 1], level + 1, surplus, False))
        return found

    def near(self, word: str, surplus: bool = True, deficit: bool = True) -> list[str]:
        """All words one edit away; without a surplus or deficit, no longer or shorter ones."""
        key = (tuple(letter_counts(word)), surplus, deficit)
        if key not in self.reached:  # words of the same letters take the same way
            self.reached[key] = self.reach(*key)
        return [w for w in self.reached[key] if one_edit_apart(word, w)]


def halves(word: Column) -> Column:
    """The halves by which a word meets all near ones: those of the shorter word of a pair, for either role."""
    size = F.length(word)

    def of(shorter: Column) -> list[Column]:
        n = F.floor(shorter / 2).cast("int")
        place = [word.substr(F.lit(1), n), word.substr(size - n + 1, n)]
        return [F.struct(shorter.alias("shorter"), F.lit(i == 1).alias("last"), p.alias("letters")) for i, p in enumerate(place)]

    return F.array(*of(size), *of(size - 1))


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n_near` and `best`, the most frequent near word as `n` and `form`, of all words of `word`, `n` that have one.

    Of equally frequent near words the first in code-point order is the best. Words have two letters or more.
    """

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held = None, {}

        def found() -> Iterator[tuple]:
            if len(held) < 2:
                return
            shorter, last, letters = place
            trie = CountTrie(w for w in held if len(w) == shorter)
            near = {w: [] for w in held}
            for word in held:
                if len(word) == shorter:
                    near[word] += trie.near(word)
                else:
                    for w in trie.near(word, surplus=False):
                        near[word].append(w)
                        near[w].append(word)
            for word, others in near.items():
                if last:  # words that share their first half too have met there
                    others = [w for w in others if w[: len(letters)] != word[: len(letters)]]
                if others:
                    form = min(others, key=lambda w: (-held[w], w))
                    yield word, held[word], len(others), form, held[form]

        for batch in batches:
            rows = []
            for word, n, shorter, last, letters in batch.itertuples(index=False):
                if (shorter, last, letters) != place:
                    rows += found()
                    place, held = (shorter, last, letters), {}
                held[word] = n
            yield pd.DataFrame(rows, columns=["word", "n", "n_near", "form", "form_n"])
        yield pd.DataFrame(list(found()), columns=["word", "n", "n_near", "form", "form_n"])

    key = ["shorter", "last", "letters"]
    met = words.select("word", "n", F.explode(halves(F.col("word"))).alias("half")).select("word", "n", *[f"half.{k}" for k in key])
    near = met.repartition(*key).sortWithinPartitions(*key).mapInPandas(search, "word string, n bigint, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.form").alias("best")
    )


def follow(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last word that following `form` leads to, for rows of `word`, `form` without circles."""
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if not steps.where("moved").head(1):
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """The words of the whole `text` of every row, with what they are probably variants of.

    Takes words of at least `shortest` letters (2 or more) that occur `least` times or more in all. A word's `form` is its
    most frequent near word, the first in code-point order of equally frequent ones, if that is at
    least `times` (2 or more) as frequent as the word; else null. `root` is where the forms lead in the end,
    the word itself if it has none. `n`, `n_near` and `form_n` are the number of occurrences, of
    near words and of the form's occurrences. Null texts have no words, repeated rows count each
    time, other columns are left out, and a table without words gives no rows.
    """
    words = stored(count_words(docs, shortest).where(F.col("n") >= least))
    near = words.join(near_words(words), "word", "left")
    form = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    rows = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")))
    roots = follow(rows.where("form is not null").select("word", "form.form"))
    return rows.join(roots, "word", "left").select(
        "word", "form.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )
