"""Score texts with a bigram language model kept in a log-frequency Bloom filter.

The filter holds each word and word pair once for every step of its count on a logarithmic
scale. Asking for step after step until one is missing gives back the count, so the frequent
part of the model is one bit array of fixed size that every executor gets. Words and pairs
too rare for the filter's room stay in the table of counts and are looked up there by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .tables import documents, split_of
from .text import WordHashes, mix, ngram_hashes, spaced_words

#: Counts grow by this factor from step to step.
GROWTH = 1.3
STEPS = 80
#: Probes for each membership test.
PROBES = 4
#: The filter is built in this many parts, each of which owns its own bits.
PARTS = 64
#: Words whose exact counts every executor gets, for the plain word score.
FREQUENT = 1 << 18
#: Counts that a pair's own evidence needs to weigh as much as its second word's probability.
BACKOFF = 20.0
END = b"\n"  # can't be a word, as words hold no white space

#: The smallest count of each step: every count at first, then by GROWTH.
COUNTS = np.unique(np.ceil(GROWTH ** np.arange(STEPS)))


def steps_of(counts: np.ndarray) -> np.ndarray:
    """The number of steps that each count reaches."""
    return np.searchsorted(COUNTS, counts, side="right")


def least_count(histogram: pd.DataFrame, room: int, cost: np.ndarray) -> int:
    """The smallest count so that all items with it or more fit.

    `histogram` has the number of items, `items`, with each count, `n`; `cost` is what one of them takes.
    """
    by = np.argsort(-histogram["n"].to_numpy())
    n, taken = histogram["n"].to_numpy()[by], np.cumsum((histogram["items"].to_numpy() * cost)[by])
    fit = int(np.searchsorted(taken, room, side="right"))
    return int(n[fit - 1]) if fit else np.iinfo(np.int64).max


def bit_of(hashes: np.ndarray, step: int, probe: int, part_bits: int) -> np.ndarray:
    """The bit in its part that a probe for an item's step looks at."""
    seed = np.uint64((0x632BE59BD9B4E019 * (step * PROBES + probe + 1)) % (1 << 64))
    return (mix(hashes ^ seed) % np.uint64(part_bits)).astype(np.int64)


def part_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(PARTS - 1)).astype(np.int64)


class Filter(NamedTuple):
    """The bits of all parts, 32 to a number, and the count below which items were left out; 0 if none were."""

    words: np.ndarray
    least: int

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """About how often each item occurred: the middle of the highest step reached without a gap.

        0 if there is none, or NaN if the item may have been left out.
        """
        size = self.words.shape[1] * 32
        found, left = np.zeros(len(hashes)), np.arange(len(hashes))
        for step, count in enumerate(COUNTS):
            for probe in range(PROBES):
                bit = bit_of(hashes[left], step, probe, size)
                words = self.words[part_of(hashes[left]), bit >> 5]
                left = left[(words >> (bit & 31).astype(np.uint32)) & np.uint32(1) > 0]
            if not len(left):
                break
            following = COUNTS[step + 1] if step + 1 < len(COUNTS) else count
            found[left] = (count + max(count, following - 1)) / 2
        if self.least:
            found[found < COUNTS[steps_of(self.least) - 1]] = np.nan
        return found


class Model(NamedTuple):
    filter: Filter
    tokens: int
    distinct: int
    texts: int


def log_probability(before: np.ndarray, own: np.ndarray, together: np.ndarray, smoothed: float) -> np.ndarray:
    """Log10 probability of words, from the counts of the word before, the word itself and the pair."""
    together = np.minimum(together, np.minimum(before, own))
    return np.log10((together + BACKOFF * (own + 0.1) / smoothed) / (before + BACKOFF))


def count_grams(docs: DataFrame) -> DataFrame:
    """`hash`, `size` (1 or 2 words) and `n` of every word and pair in the whole texts, counted over all rows.

    Each text ends with an end token; a pair may also be the start of a text and its first word.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, n = WordHashes(), [], 0
        end = hashes.of([END])

        def counted() -> Iterator[pd.DataFrame]:
            texts = np.concatenate(held)
            pairs = ngram_hashes(texts, 2)
            held.clear()
            for size, grams in ((1, texts[1:]), (2, pairs)):
                values, counts = np.unique(grams, return_counts=True)
                for at in range(0, len(values), 200_000):
                    yield pd.DataFrame({"hash": values[at : at + 200_000].view(np.int64), "size": size, "n": counts[at : at + 200_000]})

        for batch in batches:
            for text in batch["text"]:
                if not held:
                    held.append(end)  # the end of one text is the start of the next
                held.append(np.append(hashes.of(spaced_words(text)), end))
                n += len(held[-1])
                if n > 2_000_000:
                    yield from counted()
                    n = 0
        if held:
            yield from counted()

    text = docs.select(F.col("text").cast("binary").alias("text"))
    return text.mapInPandas(scan, "hash bigint, size int, n bigint").groupBy("hash", "size").agg(F.sum("n").alias("n"))


def build_filter(counts: DataFrame, bits: int) -> Filter:
    """The filter over `hash`, `n`, with the most frequent words and pairs that fit into `bits`.

    At most a third of the bits are set, whatever the corpus holds, so that a wrong answer
    needs `PROBES` of them by chance.
    """
    histogram = counts.groupBy("n").agg(F.count("*").alias("items")).toPandas()
    least = least_count(histogram, bits // 3 // PROBES, steps_of(histogram["n"].to_numpy()))
    part_bits = bits // PARTS

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        hashes, steps = part["hash"].to_numpy().view(np.uint64), steps_of(part["n"].to_numpy())
        full = np.zeros(part_bits, bool)
        for step in range(steps.max()):
            own = hashes[steps > step]
            for probe in range(PROBES):
                full[bit_of(own, step, probe, part_bits)] = True
        words = np.packbits(full, bitorder="little").tobytes()
        return pd.DataFrame({"part": [int(part_of(hashes[:1])[0])], "words": [words]})

    parts = counts.where(F.col("n") >= least).select("hash", "n").groupBy(F.col("hash").bitwiseAND(F.lit(PARTS - 1))).applyInPandas(fill, "part int, words binary")
    words = np.zeros((PARTS, part_bits // 32), np.uint32)
    for r in parts.toLocalIterator():
        words[r["part"]] = np.frombuffer(r["words"], np.uint32)
    return Filter(words, least if (histogram["n"] < least).any() else 0)


def add_rare(scored: DataFrame, counts: DataFrame, smoothed: float) -> DataFrame:
    """`row` and `rest`: the log probabilities of all words that need a count of `hash`, `n`.

    `scored` has the distinct hashes that a row asks for, `sought`, and in `waiting` the three
    counts of each such word, first those before; -1 - i stands for the count of hash i.
    """
    sought = scored.select("row", F.posexplode("sought").alias("place", "hash"))
    found = sought.join(counts, "hash").groupBy("row").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    waiting = scored.where(F.size("sought") > 0).select("row", "waiting", F.size("sought").alias("size")).join(found, "row", "left")

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rest = []
            for given, size, places, n in zip(batch["waiting"], batch["size"], batch["places"], batch["n"], strict=True):
                own = np.zeros(size)
                if places is not None:  # else the model knows none of them
                    own[places] = n
                given = np.where(given < 0, own[np.maximum(-1 - given, 0).astype(np.int64)], given)
                rest.append(log_probability(*given.reshape(3, -1), smoothed).sum())
            yield pd.DataFrame({"row": batch["row"], "rest": rest})

    return waiting.select("row", "waiting", "size", F.col("found.place").alias("places"), "found.n").mapInPandas(add, "row bigint, rest double")


def score_texts(docs: DataFrame, learned: Column, bits: int = 1 << 28) -> DataFrame:
    """Log10 probabilities of every row's whole `text`, under a model of the rows for which `learned` holds.

    Returns `doc_id`, `learned`, `n_tokens`, `n_known`, `train_tokens`, `base_score` (words alone,
    with exact counts) and `score` (the model's). Null texts are empty: their end token alone.
    The filter takes `bits` / 8 bytes on each executor, at every size of the corpus; counts
    that don't fit are joined to the texts that need them.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", learned.alias("learned"))
    counts = stored(count_grams(docs.where("learned")))
    words = counts.where("size = 1").select("hash", "n")
    totals = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    texts = docs.where("learned").count()
    model = Model(build_filter(counts, bits), totals["tokens"] or 0, totals["distinct"], texts)

    histogram = words.groupBy("n").agg(F.count("*").alias("items")).toPandas()
    least = least_count(histogram, FREQUENT, np.ones(len(histogram), np.int64))
    frequent = words.where(F.col("n") >= least).toPandas().sort_values("hash")
    # plain values, as executors can read those without this package
    sent = spark.sparkContext.broadcast((*model.filter, *model[1:], frequent["hash"].to_numpy(), frequent["n"].to_numpy()))

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        bits, left_out, tokens, distinct, texts, exact, exact_counts = sent.value
        model = Model(Filter(bits, left_out), tokens, distinct, texts)
        hashes, row = WordHashes(), TaskContext.get().partitionId() << 40
        end = hashes.of([END])
        smoothed = model.tokens + 0.1 * (model.distinct + 1)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                texts = [np.append(hashes.of(spaced_words(t)), end) for t in part["text"]]
                starts = np.cumsum([0] + [len(t) for t in texts])[:-1]
                tokens = np.concatenate([end, *texts])
                pairs, pair_of = np.unique(ngram_hashes(tokens, 2), return_inverse=True)
                values, value_of = np.unique(tokens, return_inverse=True)
                about = model.filter.counts(values)
                about[values == end[0]] = model.texts
                given = np.stack([about[value_of[:-1]], about[value_of[1:]], model.filter.counts(pairs)[pair_of]])
                score = log_probability(*given, smoothed)
                waits = np.isnan(score)

                signed = values.view(np.int64)
                place = np.minimum(np.searchsorted(exact, signed), max(0, len(exact) - 1))
                listed = exact[place] == signed if len(exact) else np.zeros(len(values), bool)
                plain = np.where(listed, np.log10(np.where(listed, exact_counts[place] if len(exact) else 0, 0) + 0.1), 0.0)
                words, common = value_of[1:], listed[value_of[1:]]
                rare, rare_n, sought, waiting = [], [], [], []
                for a, b in zip(starts, [*starts[1:], len(words)], strict=True):
                    some, n = np.unique(signed[words[a:b][~common[a:b]]], return_counts=True)
                    rare.append(some)
                    rare_n.append(n)
                    at = a + np.flatnonzero(waits[a:b])
                    counts_of = given[:, at].ravel()
                    missing = np.isnan(counts_of)
                    asked = np.concatenate([signed[value_of[at]], signed[value_of[at + 1]], pairs.view(np.int64)[pair_of[at]]])
                    some, place = np.unique(asked[missing], return_inverse=True)
                    counts_of[missing] = -1 - place
                    sought.append(some)
                    waiting.append(counts_of)
                yield pd.DataFrame(
                    {
                        "row": np.arange(row, row + len(part)), "doc_id": part["doc_id"].to_numpy(), "learned": part["learned"].to_numpy(),
                        "n_tokens": [len(t) for t in texts], "known": np.add.reduceat(common.astype(np.int64), starts),
                        "plain": np.add.reduceat(plain[words], starts), "score": np.add.reduceat(np.where(waits, 0.0, score), starts),
                        "rare": rare, "rare_n": rare_n, "sought": sought, "waiting": waiting,
                    }
                )
                row += len(part)

    schema = "row bigint, doc_id bigint, learned boolean, n_tokens bigint, known bigint, plain double, score double, rare array<bigint>, rare_n array<bigint>, sought array<bigint>, waiting array<double>"
    text = docs.select("doc_id", "learned", F.col("text").cast("binary").alias("text"))
    scored = stored(text.mapInPandas(scan, schema))
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("hash"), F.col("rare_n").alias("times"))))
    rare = (
        rare.join(words.where(F.col("n") < least), "hash")
        .groupBy("row")
        .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 0.1)).alias("more"))
    )
    known = F.col("known") + F.coalesce("found", F.lit(0))
    unknown = (F.col("n_tokens") - known) * F.log10(F.lit(0.1))
    smoothed, score = model.tokens + 0.1 * (model.distinct + 1), F.col("score")
    if model.filter.least:
        left_out = counts.where(F.col("n") < model.filter.least).select("hash", "n")
        scored = scored.join(add_rare(scored, left_out, smoothed), "row", "left")
        score += F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        known.alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + F.coalesce("more", F.lit(0.0)) + unknown - F.col("n_tokens") * F.log10(F.lit(smoothed))).alias("base_score"),
        score.alias("score"),
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document's text? Learned from nine tenths of the documents."""
    scored = score_texts(documents(spark, data_dir), split_of(F.col("doc_id"), 10) != 0)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
