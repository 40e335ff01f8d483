import random
from collections import Counter

from clientele.llm import spelling


def plain_near(a, b):
    """Whether one edit turns a into b, by making all words one edit away."""
    letters = set(a + b)
    made = {a[:i] + a[i + 1 :] for i in range(len(a))}
    made |= {a[:i] + c + a[i + j :] for i in range(len(a) + 1) for c in letters for j in (0, 1)}
    return a != b and b in made


def made_up_words(seed, n):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abehnä", k=rng.randint(4, 8))) for _ in range(n)}
    for word in sorted(words)[::3]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "i" + word[at:], word[:at] + "ß" + word[at + 1 :]}
    return sorted(w for w in words if len(w) >= 5)


def test_trie_finds_all_near_words():
    words = made_up_words(1, 250)
    trie = spelling.CountTrie(words)
    for word in words:
        assert sorted(trie.near(word)) == [w for w in words if plain_near(word, w)]


def test_variants_match_comparing_all_words(spark, make_docs):
    rng = random.Random(2)
    words = made_up_words(2, 200)
    counts = Counter({w: rng.choice([1, 2, 3, 4, 6, 8, 9, 20, 50]) for w in words})
    tokens = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i : i + 90]) for i in range(0, len(tokens), 90)]
    texts += [None, "", "1 - 2", "HÄNNE,HÄNNE;HÄNNE hÄnne", "ab ab ab ab"]
    counts["hÄnne"] = 4
    rows = {r.word: r for r in spelling.group_variants(make_docs(texts).withColumnRenamed("source", "word")).collect()}
    n = {w: c for w, c in counts.items() if c >= 3}
    assert {w: r.n for w, r in rows.items()} == n
    form = {}
    for word in n:
        near = [w for w in n if plain_near(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
        assert (rows[word].form, rows[word].n_near, rows[word].form_n) == (form[word], len(near), n.get(form[word]))
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        assert rows[word].root == root
    assert sum(f is not None for f in form.values()) > 20


def test_no_words(make_docs):
    assert spelling.group_variants(make_docs([None, "12"])).count() == 0
    assert spelling.group_variants(make_docs([])).count() == 0
