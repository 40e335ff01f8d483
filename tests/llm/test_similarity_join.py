import random
import re
from collections import Counter

import numpy as np
import pytest

from clientele.llm.similarity_join import (
    components,
    fine_parities,
    further_prefixes,
    group_similar,
    may_be_similar,
    repeats,
    share_prefixes,
    similar,
    similar_documents,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    """Counts the common shingles of all pairs through an index, then follows the links."""
    sets = [(d, shingles(t)) for d, t in docs]
    holders = {}
    for i, (_, own) in enumerate(sets):
        for s in own:
            holders.setdefault(s, []).append(i)
    common = Counter((i, j) for held in holders.values() for n, i in enumerate(held) for j in held[n + 1 :])
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, j), n in common.items():
        if 100 * n >= 75 * (len(sets[i][1]) + len(sets[j][1]) - n):
            root[find(i)] = find(j)
    smallest = {}
    for i, (d, _) in enumerate(sets):
        smallest[find(i)] = min(d, smallest.get(find(i), d))
    return sorted((d, len(own), smallest[find(i)]) for i, (d, own) in enumerate(sets))


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_comparing_all_pairs(spark, make_docs, seed):
    rng = random.Random(seed)
    passage = "a passage that very many of the documents share with all others"
    texts = [None, "", " \n", "one", "ONE", "one two three four", "one two three", "same words " * 40]
    for _ in range(25):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.choice([6, 12, 40, 90]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9)}"
            texts.append(" ".join(copy) + rng.choice(["", " " + passage]))
    near = "this text has a near copy and shares its id with a text that is empty " * 2
    docs = make_docs([*texts, (3, "an id again with other words in it"), (9000, near), (9000, ""), (9001, near + "end")])
    assert sorted(tuple(r) for r in group_similar(docs).collect()) == brute([(d.doc_id, d.text) for d in docs.collect()])


def test_results_do_not_depend_on_batches(spark, make_docs):
    docs = make_docs([f"{'many of these words are the same in all texts ' * 3} w{i % 40} w{i % 7}" for i in range(120)])
    expected = brute([(d.doc_id, d.text) for d in docs.collect()])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert sorted(tuple(r) for r in group_similar(docs).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert {(r.key, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_empty_table(make_docs):
    assert group_similar(make_docs([])).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_tables(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(tuple(r) for r in similar_documents(spark, data_dir).collect()) == brute([tuple(d) for d in docs])


def test_fine_parities_never_refuse_a_similar_pair():
    rng = np.random.default_rng(5)
    refused = 0
    for size in (3, 100, 255, 257, 1000, 9000):
        for changed in (0.0, 0.05, 0.13, 0.3, 1.0):
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            b = a.copy()
            b[: int(changed * size)] = rng.integers(0, 1 << 63, int(changed * size), dtype=np.uint64)
            for other in (b, b[: int(0.8 * size)], np.append(b, rng.integers(0, 1 << 63, size // 4, dtype=np.uint64))):
                common = len(np.intersect1d(a, other))
                is_similar = 100 * common >= 75 * (len(a) + len(other) - common)
                passes = may_be_similar(
                    *(fine_parities(s).tobytes() for s in (a, other)), len(a) + len(other), 75
                )
                assert passes or not is_similar
                refused += not passes
                assert not (passes and changed == 1.0 and size > 200)
    assert refused > 20


def test_similar_sets_share_prefixes_under_every_order():
    rng = np.random.default_rng(8)
    refused = 0
    for size in (1, 2, 7, 40, 1000):
        for changed in (0.0, 0.14, 0.5, 1.0):
            for _ in range(20):
                a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
                new = round(changed * size) if changed > 0.2 else int(changed * size)
                b = np.append(a[new:], rng.integers(0, 1 << 63, new, dtype=np.uint64))
                share = share_prefixes(*(further_prefixes(s, 75).tobytes() for s in (a, b)))
                assert share or not similar(a.tobytes(), b.tobytes(), 75)
                refused += not share
    assert refused >= 100  # all that have nothing in common


@pytest.mark.parametrize("values", [[], [4], [4, 4], [1, 2, 3], [1, 1, 1, 2, 3, 3], [1, 2, 2, 3, 3, 3, 4], [0, 5, 5, 5]])
def test_repeats(values):
    first, last = repeats(np.array(values, np.uint64))
    found = {values[a]: b - a + 1 for a, b in zip(first.tolist(), last.tolist(), strict=True)}
    assert found == {v: n for v, n in Counter(values).items() if n > 1}
