"""Pack tokenized documents into fixed-length training sequences with little padding.

Large-item matching: pieces longer than a third of a sequence fit at most twice
into one, so the longest is paired with the longest other that still fits; the
shorter pieces then go, longest first, into the tightest gap that takes them.
Only the number of pieces of each length decides the plan. It is made from that
histogram, which has one row for each possible length however many documents there
are, and the pieces are then dealt to the planned places by their rank within their length.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .tables import documents
from .text import REMEMBERED_WORDS

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLAN_SCHEMA = "_length bigint, _first bigint, _last bigint, _each bigint, _sequence bigint, _place bigint"

#: Rows of one length that are ranked together in one task.
RANKED_TOGETHER = 200_000


#: White space to the tokenizer, as opposed to str.split, which also splits at the separators 1C to 1F.
SPACE = "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"

_LATIN = [chr(b) for b in range(256)]
#: Latin-1 in lower case, with every white space as a space.
LOWER = bytes(32 if re.fullmatch(SPACE, c) else ord(c.lower()) for c in _LATIN)
#: Space, "a" for letters and digits, "!" for all else.
KIND = bytes(32 if re.fullmatch(SPACE, c) else 97 if c.isalnum() else 33 for c in _LATIN)


def _latin(text: str) -> bytes | None:
    """The text in lower-case Latin-1; None if it has other characters or what may be a special token."""
    try:
        return None if "<|" in text else text.encode("latin-1").translate(LOWER)
    except UnicodeEncodeError:
        return None


def _words(text: str | None) -> list[bytes | str]:
    """The words of a text, in lower-case Latin-1 where they can be written so.

    Commas and full stops at the end of a word become words, as they are to the tokenizer
    unless another sign stands before them.
    """
    if not text:
        return []
    latin = _latin(text)
    if latin is None:
        return [_latin(w) or w for w in re.split(SPACE, text) if w]
    if b"!! " not in latin.translate(KIND):
        latin = latin.replace(b", ", b" , ").replace(b". ", b" . ")
    return latin.split()


class _WordIds(dict):
    """Token ids of words without white space, as bytes, remembered for up to a million words.

    Latin letters go straight to the merge rules. Any other word takes the tokenizer's whole way.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        # the merge rules see each byte as a printable character
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.shown = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(plain)))}

    def __missing__(self, word: bytes | str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("latin-1") if isinstance(word, bytes) else word
        if isinstance(word, bytes) and text.isalpha():
            shown = text if text.isascii() else text.encode().decode("latin-1").translate(self.shown)
            ids = [t.id for t in self.model.tokenize(shown)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of each whole text and an end token, cut only where they exceed `capacity`.

    One row per piece: `doc_id`, `piece` from 0, `start` (ids before it in its document),
    `length` and `ids` as little-endian unsigned 32-bit numbers. A null or empty text is
    its end token alone. The vocabulary must treat white space as a boundary and drop it:
    each word is then encoded once and remembered.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordIds(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, text in batch.iloc[at : at + 256].itertuples(index=False):
                    ids = b"".join(map(known.__getitem__, _words(text))) + end
                    for piece, b in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[b : b + 4 * capacity]
                        rows.append((doc_id, piece, b // 4, len(cut) // 4, cut))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(encode, PIECE_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length, as (length, first, last, each, sequence, place).

    The pieces ranked `first` to `last` within their length go, `each` to a sequence, to the
    sequences from `sequence` on, one after the other from `place` on.
    """
    left = {n: c for n, c in counts.items() if c}
    taken = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences that have it, as (first, how many)
    sizes: list[int] = []  # the gaps in use, in order
    plan: list[tuple[int, int, int, int, int, int]] = []
    opened = 0

    def put(length: int, pieces: int, each: int, sequence: int, place: int) -> None:
        plan.append((length, taken[length], taken[length] + pieces - 1, each, sequence, place))
        taken[length] += pieces
        left[length] -= pieces

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - a + 1)
        b = next((large[i] for i in range(fits - 1, -1, -1) if left[large[i]] > (large[i] == a)), None)
        n = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, n, 1, opened, 0)
        if b is not None:
            put(b, n, 1, opened, a)
        leave(capacity - a - (b or 0), opened, n)
        opened += n

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            i = bisect_left(sizes, length)
            if i == len(sizes):
                n = -(-left[length] // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = sizes[i]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[i]
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            put(length, full * each, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, full)
            leave(gap, sequence + full, n - full)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have `doc_id`, `piece` and `length` (1 to `capacity`).

    Sequences hold at most `capacity` tokens without gaps. Repeated rows are packed as often
    as they occur. The rows are read three times, so pass a stored table. Columns of the same
    names as the two new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    groups = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "_group")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        grouped.withColumn("_nth", F.row_number().over(within) - 1)
        .join(before, ["length", "_group"])
        .withColumn("_rank", F.col("_before") + F.col("_nth"))
    )
    nth = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
        .withColumn("offset", F.col("_place") + nth % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its place and the CRC-32 of its token ids.

    The ids themselves stay in the stored table of pieces; they need not move for the plan.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(tokenize(docs, file, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")))
    return pack(pieces.drop("ids"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document's text go in the training sequences of 4,096 tokens?"""
    return pack_documents(documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
