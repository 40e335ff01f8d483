from hashlib import sha256

from pyspark.sql import functions as F

from clientele.llm import manifest

LEAVES = "doc_id bigint, lang string, leaf string, found string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root over the nodes, and for each of them its siblings from the bottom up."""
    proofs = {i: [] for i in range(len(nodes))}
    level = 0
    while len(nodes) > 1:
        for i, siblings in proofs.items():
            other = (i >> level) ^ 1
            if other < len(nodes):
                siblings.append(nodes[other])
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        level += 1
    return nodes[0], list(proofs.values())


def check(spark, rows):
    frame = spark.createDataFrame([(i, lang, leaf, leaf) for i, lang, leaf in rows], LEAVES)
    got = manifest.check_found(manifest.build_manifest(frame)).collect()
    by_lang = {}
    for i, lang, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        by_lang.setdefault(lang, []).append((i, leaf))
    trees = {lang: plain_tree([leaf for _, leaf in leaves]) for lang, leaves in by_lang.items()}
    root, above = plain_tree([t[0] for t in trees.values()])
    want = [
        (i, lang, leaf, trees[lang][0], root, "".join(proof + over))
        for (lang, leaves), over in zip(by_lang.items(), above, strict=True)
        for (i, leaf), proof in zip(leaves, trees[lang][1], strict=True)
    ]
    assert sorted(map(str, ((r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof) for r in got))) == sorted(map(str, want))
    assert all(r.verified and r.folded_root == root for r in got)


def test_trees_of_every_shape(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 2)  # so that a tree takes several blocks
    monkeypatch.setattr(manifest, "BLOCK", 4)
    sizes = {None: 1, "": 2, "de": 3, "en": 70, "fr": 4, "é": 5, "zh": 17}
    rows = [(i * 37 % 101, lang, digest(f"{lang} {i}")) for lang, n in sizes.items() for i in range(n)]
    check(spark, [*rows, (None, "en", digest("no id")), (None, "en", digest("no id")), (5, "en", digest("an id again"))])


def test_one_row_and_none(spark):
    check(spark, [(1, "de", digest("alone"))])
    assert manifest.check_found(manifest.build_manifest(spark.createDataFrame([], LEAVES))).count() == 0


def test_row_digests_and_changed_rows(spark, make_docs):
    docs = make_docs(["Käse", None, "", "a:b"])
    leaf = manifest.row_digest([F.col(c) for c in manifest.COLUMNS])
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(F.col("doc_id") != 2, leaf).alias("found"))
    leaves = leaves.withColumn("found", F.when(F.col("doc_id") == 3, F.sha2(F.lit("changed"), 256)).otherwise(F.col("found")))
    rows = {r.doc_id: r for r in manifest.check_found(manifest.build_manifest(leaves)).collect()}
    source = "20:made up for the test"
    assert rows[0].leaf == digest(f"1:0{source}--5:Käse") and rows[1].leaf == digest(f"1:1{source}---")
    assert rows[2].leaf == digest(f"1:2{source}--0:")
    assert {i: r.verified for i, r in rows.items()} == {0: True, 1: True, 2: False, 3: False}
    assert rows[2].folded_root is None and rows[3].folded_root != rows[3].root
