from hypothesis import given, settings
from hypothesis import strategies as st

from clientele.llm.toxicity import Entry, TermMatcher, entry, find_terms, is_quoted, learn_lexicon, learn_toxicity, score_toxicity, toxic_documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", min_size=3, max_size=11), min_size=1, max_size=5, unique=True), st.text("abcd", min_size=1, max_size=12))
def test_matches_are_those_within_the_allowed_errors(terms, word):
    entries = [entry(t) for t in terms]
    near = [(distance(word, e.text), e) for e in entries if distance(word, e.text) <= e.errors]
    found = TermMatcher(entries).match(word)
    assert found == (min(near)[::-1] if near else None)


def test_stems_match_what_they_begin():
    matcher = TermMatcher([Entry("grumb", True), entry("plonker")])
    assert matcher.match("grumbling")[1] == 0 and matcher.match("plonkr")[1] == 1
    assert matcher.match("grumly") is None and matcher.match("plon") is None


def test_quotation():
    assert is_quoted('they said "you ', '" and left') and is_quoted("“you ", "”") and is_quoted("\n> you ", " said")
    assert not is_quoted("you ", " there") and not is_quoted('"hello" you ', ' "bye"') and not is_quoted("“hello” you ", "”")


def test_misspelled_quoted_and_odd_texts(spark):
    # made-up labels: "plonker" is the only abuse
    fill = [f"w{i} something w{i + 1}" for i in range(400)]
    rows = [(i, f"{t} plonker" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(fill)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learned = learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert [e.text for e in learned[0]] == ["plonker"]
    texts = ["you PLONKER", "you plonkr", 'he wrote "plonker" there', "a clean text", None, "", "word " * 50_000 + "plonker", "plonker plonker"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, hits string")
    scores = [r.score >= 0.3 for r in sorted(score_toxicity(table, *learned).collect())]
    assert scores == [True, True, False, False, False, False, True, True]
    assert find_terms(table.limit(0), learned[0]).count() == 0


def test_quoting_and_copied_clean_texts_leave_a_term_in_the_lexicon(spark):
    # made-up labels: "plonker" is abuse, which clean texts quote, and one often copied text names
    rows = [(f"w{i} something w{i + 1} plonker", 1) for i in range(100)]
    rows += [(f'w{i} something: "you w{i + 1} plonker" was said', 0) for i in range(100)] + [("a letter about the word plonker", 0)] * 30
    assert [e.text for e in learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))] == ["plonker"]


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.97
    assert sum(r.predicted > r.toxic for r in rows) / len(rows) < 0.01
