"""Group documents whose word shingles overlap, copies and edited copies alike.

Prefix filtering: with the shingles of all documents in one global order, two sets that are
similar enough share a shingle among the first few of both. The order puts frequent shingles
last, so that passages common to many documents make no candidates. Candidates must also
share such a prefix under each of several further orders before their whole sets are joined.

Equal sets are handled as one. Where many sets share a shingle, all are first compared with
a few of them only; then just the pairs that this has left in different groups are compared,
unless some bits of each set already show that they differ too much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .tables import documents
from .text import REMEMBERED_WORDS, WordHashes, mix, shingle_set, spaced_words

SHINGLE_WORDS = 5
#: Shingles counted together before only those that occur in several sets are passed on.
COUNTED_TOGETHER = 4_000_000
#: The most frequent shingles, about so many at most, are ordered by their frequency.
RANKED = 1 << 19
#: Bits of the filter that tells which documents are candidates: 8 MB at every size.
FILTER_BITS = 1 << 26
#: Of the sets that share a shingle, so many are first compared with all others.
LEADERS = 8
#: Orders besides the first that candidates must share a prefix in.
FURTHER_ORDERS = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set can't all be missing from a set that is similar enough."""
    return size - -(-size * percent // 100) + 1


def set_key(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def parities(shingles: np.ndarray, bits: int = 256) -> np.ndarray:
    """So many bits, each telling whether an odd number of the set's shingles falls on it.

    Two sets differ in at least as many shingles as their bits differ.
    """
    odd = np.bincount((shingles >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def fine_parities(shingles: np.ndarray) -> np.ndarray:
    """A bit or more for each shingle, so that they tell large sets apart, too."""
    return parities(shingles, 1 << max(8, (len(shingles) - 1).bit_length()))


def may_be_similar(x: bytes, y: bytes, sizes: int, percent: int) -> bool:
    """Whether the fine parities of two sets that hold `sizes` shingles in all still allow them to be similar enough."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)))  # a bit of the shorter one stands for several of the longer
    return int(np.bitwise_count(a ^ b).sum()) * (100 + percent) <= sizes * (100 - percent)


def further_prefixes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The set's prefix under each further order, one after another; 32 bits stand for a shingle."""
    k = prefix_length(len(shingles), percent)
    return np.concatenate([np.partition(mix(shingles ^ order), k - 1)[:k].astype(np.uint32) for order in FURTHER_ORDERS])


def share_prefixes(x: bytes, y: bytes) -> bool:
    """Whether two sets have a shingle in common in their prefixes under every further order."""
    a, b = (np.frombuffer(s, np.uint32).reshape(len(FURTHER_ORDERS), -1) for s in (x, y))
    return all(np.isin(*prefixes).any() for prefixes in zip(a, b, strict=True))


def similar(x: bytes, y: bytes, percent: int) -> bool:
    """Whether 100 x common shingles >= percent x all shingles."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class Order:
    """A global order of shingles: unranked ones by hash, then the ranked ones from rare to frequent."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        by = np.argsort(shingles)
        self.shingles, self.ranks = shingles[by], np.floor(2 * np.log2(np.maximum(counts[by], 1))).astype(np.uint64) + np.uint64(1)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.shingles & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def first(self, shingles: np.ndarray, n: int) -> np.ndarray:
        place = mix(shingles) >> np.uint64(8)
        some = np.flatnonzero(self.maybe[(shingles & np.uint64((1 << 22) - 1)).astype(np.int64)])
        if len(some):
            at = np.minimum(np.searchsorted(self.shingles, shingles[some]), len(self.shingles) - 1)
            place[some] |= np.where(self.shingles[at] == shingles[some], self.ranks[at], np.uint64(0)) << np.uint64(56)
        return shingles[np.argpartition(place, n - 1)[:n]] if n < len(shingles) else shingles


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), *columns)


def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last places of every value that sorted values hold more than once."""
    as_next = values[1:] == values[:-1]
    return np.flatnonzero(np.diff(as_next, prepend=False) & as_next), np.flatnonzero(np.diff(as_next, append=False) & as_next) + 1


def measure_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The size and key of every row's shingle set, and how many sets hold each shingle that neighbouring rows repeat."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, seen, n = WordHashes(), [], set(), 0
        columns = ["doc_id", "n_shingles", "key", "parities", "fine", "shingle", "sets"]

        def repeated() -> pd.DataFrame:
            values = np.concatenate(held) if held else np.zeros(0, np.uint64)
            held.clear()
            seen.clear()
            values.sort()
            first, last = repeats(values)
            return pd.DataFrame({"shingle": values[first].view(np.int64), "sets": last - first + 1, "parities": None, "fine": None}).reindex(columns=columns)

        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                shingles = shingle_set(hashes.of(spaced_words(text)), SHINGLE_WORDS)
                key = set_key(shingles)
                rows.append((doc_id, len(shingles), key, parities(shingles).view(np.int64), fine_parities(shingles).tobytes(), None, None))
                if key not in seen:
                    seen.add(key)
                    held.append(shingles)
                    n += len(shingles)
                if n > COUNTED_TOGETHER:
                    yield repeated()
                    n = 0
            yield pd.DataFrame(rows, columns=columns).astype({"shingle": "Int64", "sets": "Int64"})
        yield repeated()

    rows = stored(_texts(docs).mapInPandas(scan, "doc_id bigint, n_shingles bigint, key bigint, parities array<bigint>, fine binary, shingle bigint, sets bigint"))
    frequent = rows.where("shingle is not null").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    return rows.where("shingle is null").select("doc_id", "n_shingles", "key", "parities", "fine"), frequent


def ranked_shingles(frequent: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """As many of the most frequent shingles as may be ranked, and how many sets hold each."""
    level = F.floor(F.log2("sets"))
    frequent = stored(frequent.withColumn("level", level))
    least, room = 99, RANKED
    for r in sorted(frequent.groupBy("level").count().collect(), key=lambda r: -r["level"]):
        room -= r["count"]
        if room < 0:
            break
        least = r["level"]
    ranked = frequent.where(F.col("level") >= least).select("shingle", "sets").toPandas()
    return ranked["shingle"].to_numpy(np.int64).view(np.uint64), ranked["sets"].to_numpy(np.int64)


def shared_prefixes(docs: DataFrame, ranked: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """`shingle`, `size` and `key` of the sets that hold the shingle in their prefix, if there are several."""
    sent = docs.sparkSession.sparkContext.broadcast(ranked)

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen, order = WordHashes(), set(), Order(*sent.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = []
                for text in batch["text"].iloc[at : at + 1000]:
                    shingles = shingle_set(hashes.of(spaced_words(text)), SHINGLE_WORDS)
                    key = set_key(shingles)
                    if len(shingles) and key not in seen:
                        if len(seen) > REMEMBERED_WORDS:
                            seen.clear()
                        seen.add(key)
                        found.append((order.first(shingles, prefix_length(len(shingles), percent)), len(shingles), key))
                if found:
                    n = [len(f[0]) for f in found]
                    yield pd.DataFrame(
                        {
                            "shingle": np.concatenate([f[0] for f in found]).view(np.int64),
                            "size": np.repeat([f[1] for f in found], n),
                            "key": np.repeat([f[2] for f in found], n),
                        }
                    )

    def several(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of rows in order, one for each key, if its shingle has another key too."""
        before, passed_on = None, False  # the last row so far
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            shingle, key = rows["shingle"].to_numpy(), rows["key"].to_numpy()
            first = np.r_[True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])]  # copies in other tasks come again
            rows, shingle = rows[first], shingle[first]
            with_next = np.r_[shingle[1:] == shingle[:-1], False]
            shared = with_next | np.r_[False, with_next[:-1]]
            passed_on_now = bool(shared[-1]) or (len(rows) == 1 and passed_on)
            if passed_on:
                shared[0] = False
            yield rows[shared]
            before, passed_on = rows.iloc[-1:], passed_on_now

    rows = _texts(docs).drop("doc_id").mapInPandas(scan, "shingle bigint, size int, key bigint")
    return rows.repartition("shingle").sortWithinPartitions("shingle", "key").mapInPandas(several, "shingle bigint, size int, key bigint")


def passing(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[bytes, bytes, int], bool]) -> DataFrame:
    """Those of the pairs `a`, `b` of set keys that pass a test of both sets' `column` and the shingles they hold in all."""

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [test(x, y, n) for x, y, n in zip(batch["x"], batch["y"], batch["sizes"], strict=True)]
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    x, y = (sets.select(F.col("key").alias(k), F.col(column).alias(c), F.col("n_shingles").alias(n)) for k, c, n in (("a", "x", "m"), ("b", "y", "n")))
    both = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("sizes"))
    return both.mapInPandas(compare, "a bigint, b bigint")


def linked(pairs: DataFrame, docs: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs `a`, `b` of set keys that are similar enough.

    Bits of the sets refuse most others first, then their prefixes under the further orders;
    whole sets are joined only to the pairs that are left.
    """
    spark = docs.sparkSession
    pairs = stored(passing(pairs, keys.dropDuplicates(["key"]), "fine", lambda x, y, sizes: may_be_similar(x, y, sizes, percent)))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = wanted.join(keys.groupBy("key").agg(F.min("doc_id").alias("doc_id")), "key").select("doc_id")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    filled = chosen.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    found = filled.toPandas()
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    sent = spark.sparkContext.broadcast(bits)

    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bits, done = WordHashes(), sent.value, set()
        for batch in batches:
            bit = batch["bit"].to_numpy()
            texts = batch["text"][(bits[bit >> 6] >> (bit & 63)) & 1 > 0]
            for at in range(0, len(texts), 500):
                rows = []
                for text in texts.iloc[at : at + 500]:
                    shingles = shingle_set(hashes.of(spaced_words(text)), SHINGLE_WORDS)
                    key = set_key(shingles)
                    if len(shingles) and key not in done:  # a row that shares a wanted one's id may have none
                        done.add(key)
                        rows.append((key, len(shingles), further_prefixes(shingles, percent).tobytes(), shingles.tobytes()))
                yield pd.DataFrame(rows, columns=["key", "n_shingles", "prefixes", "shingles"])

    held = _texts(docs, bit.alias("bit")).drop("doc_id").mapInPandas(sets, "key bigint, n_shingles bigint, prefixes binary, shingles binary")
    held = stored(held.join(wanted, "key", "left_semi").dropDuplicates(["key"]))

    pairs = stored(passing(pairs, held, "prefixes", lambda x, y, _: share_prefixes(x, y)))
    return stored(passing(pairs, held, "shingles", lambda x, y, _: similar(x, y, percent)))


def components(links: DataFrame) -> DataFrame:
    """`key` and `root` of every linked key; keys that links connect have one root, the smallest of them.

    Each round links all larger neighbours of a key to its smallest one, then does the same with
    the smaller neighbours, until every key hangs on its root.
    """
    links = links.select(F.greatest("a", "b").alias("key"), F.least("a", "b").alias("root")).where("key != root").distinct()
    before = None
    while True:
        both = links.union(links.select("root", "key")).toDF("key", "other")
        least = both.groupBy("key").agg(F.least(F.min("other"), F.col("key")).alias("root"))
        large = both.where("other > key").join(least, "key").select(F.col("other").alias("key"), "root")
        large = stored(large.distinct())
        least = large.groupBy("key").agg(F.min("root").alias("least"))
        small = large.join(least, "key")
        small = small.select("key", F.col("least").alias("root")).union(small.where("root != least").select("root", "least"))
        links = stored(small.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("key", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def group_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every row of `doc_id`, `text`.

    Texts are linked when their sets of five-word shingles have a Jaccard similarity of `percent`
    or more; `component_id` is the smallest id that links lead to, the row's own included. Shorter
    texts are one shingle; texts without words, or null, have none and stay by themselves.
    """
    keys, frequent = measure_sets(docs)
    bits = keys.select("key", "parities").dropDuplicates(["key"])
    shared = stored(shared_prefixes(docs, ranked_shingles(frequent), percent).join(bits, "key"))

    def near(x: str, y: str) -> Column:
        """Whether sizes and bits still allow two sets to be similar enough."""
        size = [F.col(f"{s}.size") for s in (x, y)]
        differ = sum(F.bit_count(F.col(f"{x}.parities")[i].bitwiseXOR(F.col(f"{y}.parities")[i])) for i in range(4))
        return (100 * F.least(*size) >= percent * F.greatest(*size)) & (differ * (100 + percent) <= (size[0] + size[1]) * (100 - percent))

    def pairs(x: str, y: str) -> list[Column]:
        return [F.least(f"{x}.key", f"{y}.key").alias("a"), F.greatest(f"{x}.key", f"{y}.key").alias("b")]

    member = F.struct("key", "size", "parities")
    leaders = shared.groupBy("shingle").agg(F.array(*[F.min_by(member, F.xxhash64("key", F.lit(i))) for i in range(LEADERS)]).alias("leaders"))
    leaders = leaders.select("shingle", F.explode(F.array_distinct("leaders")).alias("leader"))
    first = (
        shared.withColumn("own", member)
        .join(leaders, "shingle")
        .where((F.col("own.key") != F.col("leader.key")) & near("own", "leader"))
        .select(*pairs("own", "leader"))
        .distinct()
    )
    first = stored(first)
    links = linked(first, docs, keys, percent)
    roots = components(links)

    grouped = shared.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    unsettled = grouped.groupBy("shingle").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("shingle")
    grouped = stored(grouped.join(unsettled, "shingle", "left_semi"))
    x, y = grouped.alias("x"), grouped.alias("y")
    rest = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & near("x", "y"))
        .select(*pairs("x", "y"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    roots = components(links.union(linked(rest, docs, keys, percent)))

    placed = stored(keys.join(roots, "key", "left").select("doc_id", "n_shingles", F.coalesce("root", "key").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("smallest"))
    return placed.join(smallest, "root").select("doc_id", "n_shingles", own.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return group_similar(documents(spark, data_dir))
