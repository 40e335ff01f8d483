import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clientele.llm.language_id import best_path, document_languages, identify_languages, learn_languages


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-5, 0)] * 3), min_size=1, max_size=6), st.sampled_from([1.0, 3.0, 7.0]))
def test_path_is_as_good_as_the_best_of_all(scores, switch):
    scores = np.array(scores, float)
    value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - switch * sum(a != b for a, b in itertools.pairwise(path))
    assert value(best_path(scores, switch)) == max(map(value, itertools.product(range(3), repeat=len(scores))))


def made_up_texts(rng, words, n):
    return [" ".join(rng.choice(words) for _ in range(40)) for _ in range(n)]


def test_mixed_texts_and_odd_rows(spark):
    # made-up sentences of a few words each, enough to tell the three languages apart
    rng = random.Random(1)
    english = "the house and with water through which nothing would thinking about weather".split()
    german = "das haus und mit wasser durch welches nichts würde schön über zwischen".split()
    greek = "το σπίτι και με νερό μέσα από που τίποτα θα ήταν".split()
    rows = [(i, t, lang) for lang, words in (("en", english), ("de", german), ("el", greek)) for i, t in enumerate(made_up_texts(rng, words, 30))]
    schema = "doc_id bigint, text string, lang string"
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "text without a language", None)], schema)
    mixed = " ".join(english * 2 + ["42"] + german)
    odd = [(0, mixed, "x"), (1, None, None), (2, "", None), (3, "12 - 7 !", None), (4, "νερό", None), (5, "слова", None), (5, "water " * 50_000, None)]
    found = identify_languages(spark.createDataFrame(odd, schema), learn_languages(docs)).collect()
    spans = {r.doc_id: [(s["first"], s["words"], s["lang"]) for s in r.spans] for r in found}
    assert spans[0] == [(0, 25, "en"), (25, 12, "de")]
    got = [(r.doc_id, r.lang_pred) for r in found]
    assert got[0] == (0, "en") and got[1:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "el")] and got[6] == (5, "en")
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    schema = "doc_id bigint, text string, lang string"
    model = learn_languages(spark.createDataFrame([], schema))
    docs = spark.createDataFrame([(1, "some words", None)], schema)
    assert [r.lang_pred for r in identify_languages(docs, model).collect()] == ["und"]


def test_held_out_documents(spark, data_root):
    rows = document_languages(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held_out = [r.lang_pred == r.lang for r in rows if r.held_out and r.lang]
    assert len(rows) == 1000 and len(held_out) > 200
    assert sum(held_out) / len(held_out) > 0.97
