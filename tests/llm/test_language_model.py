import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm.language_model import COUNTS, document_probabilities, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), "\n"]


def base(docs):
    """Exact counts and plain word scores of (doc_id, text, whether it is learned from)."""
    counts = Counter(t for _, text, learned in docs if learned for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for doc_id, text, _ in docs:
        own = tokens(text)
        score = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        yield doc_id, len(own), sum(t in counts for t in own), n, score


def check(rows, docs):
    rows, expected = sorted(rows, key=lambda r: (r.doc_id, r.base_score)), sorted(base(docs), key=lambda r: (r[0], r[4]))
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [r[:4] for r in expected]
    assert np.allclose([r.base_score for r in rows], [r[4] for r in expected], rtol=1e-9)
    assert all(r.score <= 0 for r in rows)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_plain_scores_are_exact(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    check(document_probabilities(spark, data_dir).collect(), [(d.doc_id, d.text, zlib.crc32(str(d.doc_id).encode()) % 10 != 0) for d in docs])


def test_known_phrases_score_higher_than_their_words(spark, make_docs):
    # made-up texts: the same words in a usual and an unusual order
    texts = ["red fish swim near blue stones"] * 50 + ["stones blue near swim fish red", None, "", "unseen"] + ["word " * 30_000]
    docs = make_docs([*texts, (0, "an id again")])
    rows = score_texts(docs, F.col("doc_id") < 50, bits=1 << 20).collect()
    check(rows, [(d.doc_id, d.text, d.doc_id < 50) for d in docs.collect()])
    by_id = {r.doc_id: r for r in rows if r.doc_id}
    assert by_id[1].score > by_id[50].score + 3
    assert by_id[1].base_score == pytest.approx(by_id[50].base_score)
    assert score_texts(make_docs([]), F.lit(True), bits=1 << 20).count() == 0


@pytest.mark.parametrize("bits", [1 << 14, 1 << 22])
def test_every_pair_counts_whatever_the_filter_holds(spark, make_docs, bits):
    # made-up texts: most words and pairs are rare, and the smaller filters have no room for these
    rng = random.Random(3)
    phrases = [" ".join(f"w{rng.randint(0, 900)}" for _ in range(6)) for _ in range(300)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 6))) for _ in range(300)] + ["", "none of these", "w1 unseen w2"]
    known = [tokens(t) for t in texts[:250]]
    words = Counter(itertools.chain(*known))
    pairs = Counter(p for t in known for p in itertools.pairwise(["\n", *t]))
    smoothed = sum(words.values()) + 0.1 * (len(words) + 1)
    chance = lambda a, b: (pairs[a, b] + 20 * (words[b] + 0.1) / smoothed) / (words[a] + 20)
    expected = [sum(math.log10(chance(a, b)) for a, b in itertools.pairwise(["\n", *tokens(t)])) for t in texts]
    rows = sorted(score_texts(make_docs(texts), F.col("doc_id") < 250, bits).collect())
    assert np.allclose([r.score for r in rows], expected, rtol=0.04)  # the filter rounds larger counts


def test_small_counts_are_kept_exactly():
    assert COUNTS[:4].tolist() == [1, 2, 3, 4] and (np.diff(COUNTS) > 0).all()


def test_pairs_improve_held_out_texts(spark, data_root):
    rows = document_probabilities(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
