"""Find benchmark passages in training documents.

Winnowing: of every run of neighbouring k-word hashes only the smallest is kept, which
still leaves at least one fingerprint in every shared passage of a whole window. Documents
and benchmark are joined on these few fingerprints, and each hit is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..session import stored
from .tables import documents
from .text import WordHashes, alnum_words, ngram_hashes

#: Bits of the filter that tells which fingerprints the benchmark may hold: 4 MB at every size.
FILTER_BITS = 1 << 25
#: The benchmark's fingerprints are sent to all executors if they take no more than this.
BROADCAST_BYTES = 64 << 20

CANDIDATES = "array<struct<hash: bigint, size: int, words: string, places: array<int>>>"


def winnow(hashes: np.ndarray, run: int) -> np.ndarray:
    """Places of the last smallest hash in every `run` neighbours."""
    if len(hashes) < run:
        return np.arange(0)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, run)
    return np.unique(np.arange(len(runs)) + run - 1 - np.argmin(runs[:, ::-1], axis=1))


def _around(words: list[bytes], at: int, k: int, window: int, edge: str) -> str:
    """The k words at a place with all that can share a window with them; `edge` stands for what is beyond the text."""
    more = window - k
    found = [w.decode("utf-8", "replace") for w in words[max(0, at - more) : at + k + more]]
    return " ".join([edge] * max(0, more - at) + found + [edge] * max(0, at + k + more - len(words)))


def _shared(doc: str, item: str, k: int, window: int) -> range | None:
    """Where two surroundings agree around their k shared words, counted from the first of these; None below a window."""
    a, b, more = doc.split(" "), item.split(" "), window - k
    if a[more : more + k] != b[more : more + k]:
        return None
    first, last = more, more + k
    while first and a[first - 1] == b[first - 1]:
        first -= 1
    while last < len(a) and a[last] == b[last]:
        last += 1
    return range(first - more, last - more) if last - first >= window else None


def benchmark_fingerprints(benchmark: DataFrame, window: int, k: int) -> DataFrame:
    """The fingerprints of all items: `hash`, `size` (words of its window), the `words` around it, and the `items` that have these."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = alnum_words(text)
                size = min(window, len(words))
                n = k if size == window else size
                if size:
                    grams = ngram_hashes(hashes.of(words), n)
                    for at in winnow(grams, size - n + 1):
                        rows.append((int(grams[at].view(np.int64)), size, _around(words, int(at), n, size, ">"), item))
            yield pd.DataFrame(rows, columns=["hash", "size", "words", "item"])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInPandas(scan, "hash bigint, size int, words string, item string")
    return found.groupBy("hash", "size", "words").agg(F.collect_set("item").alias("items"))


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """Per row of `doc_id`, `text`: `n_words`, `places` of words in a benchmark window, and the `items` these are from.

    A window is `window` words in a row of one item's `text`, or the whole of a shorter item.
    A document without words, or null, has none. Every row is judged by itself, so repeated
    rows repeat their result. `places` and `items` are empty arrays for clean documents.
    """
    marks = stored(benchmark_fingerprints(benchmark, window, k))
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    filled = marks.groupBy(F.floor(bit / 32).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (bit % 32).cast("int"))).alias("bits"))
    words32 = np.zeros(FILTER_BITS // 32, np.uint32)
    for r in filled.collect():
        words32[r["at"]] = r["bits"] & 0xFFFFFFFF
    sent = docs.sparkSession.sparkContext.broadcast(words32)
    sizes = sorted(r["size"] for r in marks.select("size").distinct().collect())

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        present, hashes = sent.value, WordHashes()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = alnum_words(text)
                own, found = hashes.of(words), []
                for size in sizes:
                    n = k if size == window else size
                    grams = ngram_hashes(own, n)
                    at = winnow(grams, size - n + 1)
                    bits = (grams[at] & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    at = at[(present[bits >> 5] >> (bits & 31).astype(np.uint32)) & np.uint32(1) > 0]
                    if size < window:  # all places of a run of words that is compared as a whole
                        values, group = np.unique(grams[at], return_inverse=True)
                        same = [at[group == i] for i in range(len(values))]
                    else:
                        same = at.reshape(-1, 1)
                    for places in same:
                        first = int(places[0])
                        found.append((int(grams[first].view(np.int64)), size, _around(words, first, n, size, "<"), places.tolist()))
                rows.append((row, doc_id, len(words), [dict(zip(("hash", "size", "words", "places"), x, strict=True)) for x in found]))
                row += 1
            yield pd.DataFrame(rows, columns=["row", "doc_id", "n_words", "found"])

    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    scanned = stored(text.mapInPandas(scan, f"row bigint, doc_id bigint, n_words bigint, found {CANDIDATES}"))

    def extend(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, size, doc, item, places, items in batch.itertuples(index=False):
                same = _shared(doc, item, k if size == window else size, size)
                if same:
                    rows.append((row, sorted({p + i for p in places for i in same}), list(items)))
            yield pd.DataFrame(rows, columns=["row", "places", "items"])

    size = marks.agg(F.sum(F.octet_length("words") + 16 * F.size("items") + 40)).first()[0] or 0
    pairs = scanned.select("row", F.inline("found")).withColumnRenamed("words", "around")
    pairs = pairs.join(F.broadcast(marks) if size <= BROADCAST_BYTES else marks, ["hash", "size"])
    hits = stored(
        pairs.select("row", "size", "around", "words", "places", "items").mapInPandas(
            extend, "row bigint, places array<int>, items array<string>"
        )
    )
    collected = lambda column: hits.select("row", F.explode(column).alias("x")).groupBy("row").agg(F.collect_set("x").alias(column))
    none = lambda column, kind: F.coalesce(column, F.array().cast(f"array<{kind}>")).alias(column)
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(collected("places"), "row", "left")
        .join(collected("items"), "row", "left")
        .select("doc_id", "n_words", none("places", "int"), F.array_sort(none("items", "string")).alias("items"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, how many of their words, and from how many items?"""
    marked = mark_benchmark_words(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    hit = F.size("places").cast("long")
    return marked.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
