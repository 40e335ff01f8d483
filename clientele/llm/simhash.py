"""Group texts whose 64-bit fingerprints differ in a few bits.

Two fingerprints that differ in at most `radius` bits agree in one of `radius` + 1 runs of bits,
so only fingerprints that share such a run meet. They meet in blocks whose bits are stored
plane by plane, one bit of every fingerprint in a plane. Carry-save counters, each holding one
bit of 64 distances in a word, then add up the differences of many pairs at once, and rows
whose distances have all passed the radius are given up before the last plane.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .similarity_join import components
from .tables import documents
from .text import spaced_words

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints compared at once with all later ones of their block.
ROWS = 256
#: A block takes in whole groups until it holds so many fingerprints.
BLOCK = 1024
#: Larger groups are cut into parts of about this size, which then meet in pairs.
CROWD = 16_384
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: For each of ROWS fingerprints, the bits of those up to itself.
EARLIER = np.packbits(np.tri(ROWS, dtype=bool), axis=1, bitorder="little").view(np.uint64)


def fingerprint(text: bytes | None) -> int:
    """The bits set in over half the hashes of a text's four-word shingles, repeats included.

    A shorter text is one shingle; without words, or null, it has no bit set.
    """
    words = spaced_words(text)
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    n, spaced = min(SHINGLE_WORDS, len(words)), b" ".join(words)
    places = zip([0, *ends[:-n].tolist()], (ends[n - 1 :] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(spaced[a:b], SEED) for a, b in places), np.uint64, len(words) - n + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of words; bit j % 64 of word j // 64 in row b is bit b of fingerprint j."""
    bits = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near(planes: np.ndarray, prints: np.ndarray, at: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of `ROWS` fingerprints from place `at` on have later ones within the radius, and a bit for each of those.

    The bits start at place `at`, a multiple of 64.
    """
    own, planes = prints[at : at + ROWS], planes[:, at // 64 :]
    rows, shape = np.arange(len(own)), (len(own), planes.shape[1])
    levels = max(1, radius.bit_length())
    start = (1 << levels) - 1 - radius  # one difference more than the radius then overflows
    counters = [np.full(shape, FULL if start >> i & 1 else np.uint64(0)) for i in range(levels)]
    over = np.zeros(shape, np.uint64)
    width = min(EARLIER.shape[1], shape[1])
    over[:, :width] = EARLIER[: len(own), :width]
    if len(prints) % 64:
        over[:, -1] |= FULL << np.uint64(len(prints) % 64)
    for b in range(0, 64, 2):
        x, y = (planes[i] ^ (np.uint64(0) - (own >> np.uint64(i) & np.uint64(1)))[:, None] for i in (b, b + 1))
        half = counters[0] ^ x
        carry = (counters[0] & x) | (half & y)
        counters[0] = half ^ y
        for i in range(1, levels):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if b % 8 == 6:
            left = (over != FULL).any(axis=1)
            if not left.any():
                return rows[:0], over[:0]
            if 2 * left.sum() < len(left):
                rows, own, over, counters = rows[left], own[left], over[left], [c[left] for c in counters]
    left = (over != FULL).any(axis=1)
    return at + rows[left], ~over[left]


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one that links within the block lead to."""
    roots, planes = np.arange(len(prints)), bit_planes(prints)
    for at in range(0, len(prints), ROWS):
        for i, bits in zip(*near(planes, prints, at, radius), strict=True):
            found = roots[at + np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))]
            if (found != roots[i]).any():
                found = np.unique(np.append(found, roots[i]))
                roots[np.isin(roots, found)] = found[0]
    return prints[roots]


def link_blocks(groups: DataFrame, radius: int) -> DataFrame:
    """`a`, `b`: fingerprints `print` of the same `key` and `part` that links connect, each with the first of them."""

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            prints = np.unique(rows["print"].to_numpy(np.int64)).view(np.uint64)
            first = linked(prints, radius)
            return pd.DataFrame({"a": prints.view(np.int64), "b": first.view(np.int64)})[first != prints]

        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key, part, at = rows["key"].to_numpy(), rows["part"].to_numpy(), 0
            starts = 1 + np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1]))
            while (i := np.searchsorted(starts, at + BLOCK)) < len(starts):
                yield links(rows.iloc[at : starts[i]])
                at = starts[i]
            rest = rows.iloc[at:]
        if rest is not None and len(rest):
            yield links(rest)

    return groups.repartition("key", "part").sortWithinPartitions("key", "part").mapInPandas(link, "a bigint, b bigint")


def runs_of(value: Column, radius: int) -> Column:
    """The runs of bits of which two fingerprints within the radius share one, each with its number."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *[F.struct(F.lit(i).alias("run"), F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
          for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    )


def meeting_parts(parts: Column, own: Column) -> Column:
    """The pairs of parts that a fingerprint of part `own` takes part in; one if its group has a single part."""
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda p: p != own)
    pairs = F.transform(others, lambda p: F.least(p, own) * parts + F.greatest(p, own))
    return F.when(parts > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))


def group_by_fingerprint(docs: DataFrame, radius: int = 4) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` of every row of `doc_id`, `text`.

    Texts are linked when their fingerprints differ in at most `radius` (1 to 20) bits, those of
    texts without words included; `component_id` is the smallest id that links lead to, the row's own
    included. Repeated rows and ids each give a row; null ids are never the smallest. An empty
    table gives none, and other columns are left out.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], names=["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(scan, "doc_id bigint, print bigint"))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")))

    keyed = prints.select("print", F.explode(runs_of(F.col("print"), radius)).alias("key"))
    crowds = keyed.groupBy("key").agg(F.ceil(F.count("*") / CROWD).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("print"), parts)
    groups = keyed.join(stored(crowds), "key", "left").select("print", "key", F.explode(meeting_parts(parts, own)).alias("part"))
    groups = groups.select("print", (F.col("key.run") * (1 << 40) + F.col("key.bits")).alias("key"), "part")

    roots = components(stored(link_blocks(groups, radius)))
    placed = prints.join(roots, prints["print"] == roots["key"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    placed = stored(placed)
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("print", "component_id")
    hexadecimal = F.lpad(F.lower(F.hex("print")), 16, "0")
    return rows.join(named, "print").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have nearly the same fingerprint?"""
    return group_by_fingerprint(documents(spark, data_dir))
