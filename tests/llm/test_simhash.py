from itertools import combinations

import numpy as np
import xxhash

from clientele.llm import simhash


def plain_fingerprint(text):
    """The fingerprint by its definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(keys, links):
    """For each key the smallest one that links lead to."""
    root, before = {k: k for k in keys}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_blocks_link_like_comparing_all_pairs():
    rng = np.random.default_rng(3)
    for n in (1, 2, 63, 64, 65, 300, 700):
        prints = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        for i in range(1, n, 3):  # near the one before by up to six bits
            prints[i] = prints[i - 1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, i % 6 + 1, dtype=np.uint64))
        prints = np.unique(prints)
        for radius in (1, 4, 7):
            links = [(i, j) for i, j in combinations(range(len(prints)), 2) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius]
            root = smallest_reachable(range(len(prints)), links)
            assert simhash.linked(prints, radius).tolist() == [int(prints[root[i]]) for i in range(len(prints))]


def test_documents_match_a_plain_comparison(make_docs, monkeypatch):
    words = [f"wort{i * i % 97}" for i in range(400)]
    texts = [None, "", " \t ", "Ein", "ein", "EIN zwei", "Äpfel und\x0bBirnen und Äpfel und Birnen", " ".join(words * 60)]
    texts += [" ".join(words[i % 5 * 40 : i % 5 * 40 + 60 + i // 5 % 2]) + (f" ende{i}" if i % 3 else "") for i in range(120)]
    docs = [(i * 7 % 131, t) for i, t in enumerate(texts)] + [(500, "ein"), (500, "ein"), (None, "ein"), (None, "nur hier ohne Nummer")]
    monkeypatch.setattr(simhash, "CROWD", 9)  # so that groups are cut into parts
    frame = make_docs(docs).withColumnRenamed("source", "print")
    rows = simhash.group_by_fingerprint(frame).collect()
    prints = [plain_fingerprint(t) for _, t in docs]
    links = [(a, b) for a, b in combinations(sorted(set(prints)), 2) if (a ^ b).bit_count() <= 4]
    root = smallest_reachable(set(prints), links)
    ids = {}
    for (i, _), p in zip(docs, prints, strict=True):
        ids.setdefault(root[p], []).append(i)
    want = [(i, f"{p:016x}", min((x for x in ids[root[p]] if x is not None), default=None)) for (i, _), p in zip(docs, prints, strict=True)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))
    assert len(set(root.values())) < len(set(prints)) < len(docs)


def test_no_documents(make_docs):
    assert simhash.group_by_fingerprint(make_docs([])).count() == 0
