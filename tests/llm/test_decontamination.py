import hashlib
import random
import re

import pytest

from clientele.llm.decontamination import benchmark_overlap, mark_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    """Every window of every item against every place of every document."""
    windows = {}
    for item, text in items:
        ws = words(text)
        n = min(10, len(ws))
        for i in range(len(ws) - n + 1 if n else 0):
            windows.setdefault(tuple(ws[i : i + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        ws, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(ws) - n + 1):
                if (w := tuple(ws[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        yield doc_id, len(ws), sorted(hit), sorted(found)


def test_agrees_with_comparing_all_windows(spark, make_docs):
    rng = random.Random(5)
    vocabulary = ["red", "Blue", "grün", "日本", "x1", "7", "the"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "-", "\n"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 9, 10, 11, 25]))) for i in range(25)] + [(25, None), (26, "?!"), (3, "rare once only"), (27, "a " * 30)]
    docs = [say(rng.randint(0, 60)) for _ in range(60)] + [None, "", "...", "a " * 50]
    docs += [say(5) + " " + text + " " + say(5) for _, text in items[:25]]
    docs += [(1, "an id again"), (1, items[0][1])]
    table = make_docs(docs)
    found = mark_benchmark_words(table, spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r.doc_id, r.n_words, sorted(r.places), r["items"]) for r in found.collect())
    assert got == sorted(brute([(r.doc_id, r.text) for r in table.collect()], items))


def test_short_item_repeated_in_a_row(spark, make_docs):
    # made-up texts: the short item is as long as a fingerprint of the long one
    items = [(0, "tick " * 5), (1, "tick " * 12 + "tock")]
    docs = ["tick " * n for n in (4, 5, 9, 10, 30)] + ["so " + "tick " * 7 + "tock"]
    found = mark_benchmark_words(make_docs(docs), spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r.doc_id, r.n_words, sorted(r.places), r["items"]) for r in found.collect())
    assert got == sorted(brute(enumerate(docs), items))


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert mark_benchmark_words(make_docs([]), none).count() == 0
    assert [r.n_words for r in mark_benchmark_words(make_docs(["two words"]), none).collect()] == [2]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_tables(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select(key, "text").collect()]
    expected = [
        (d, n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit))
        for d, n, hit, found in brute(read("documents", "doc_id"), read("benchmark", "item_id"))
    ]
    assert sorted(tuple(r) for r in benchmark_overlap(spark, data_dir).collect()) == sorted(expected)
