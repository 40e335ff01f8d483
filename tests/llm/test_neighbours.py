import math

import numpy as np

from clientele.llm.neighbours import embedding_neighbours, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(queries, vectors, k=10):
    for q, v in queries:
        others = [(math.dist(v, w), i) for i, w in vectors if i != q and len(w) == len(v)]
        yield from ((q, rank, i, d) for rank, (d, i) in enumerate(sorted(others)[:k], 1))


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).astype("f4").tolist()) for i in range(60)] + [(100 + i, [1.0, 0.0, 0.0, 0.0]) for i in range(200)]
    odd = [(300, None), (301, []), (302, [0.0] * 4), (303, [1.0, None, 0.0, 0.0]), (304, [float("nan")] * 4), (305, [float("inf")] * 4)]
    other = [(400, [1.0, 2.0]), (401, [1.0, 3.0])]
    table = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, *other, rows[0]]], SCHEMA)
    found = nearest(table, table, share=1.0, block_rows=70).collect()
    expected = list(brute([*rows, *other], [*rows, *other]))
    assert [r[:3] for r in sorted(found)] == [r[:3] for r in sorted(expected)]
    assert np.allclose([r.score for r in sorted(found)], [r[3] for r in sorted(expected)])
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0


def test_finds_nearly_all_true_neighbours(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = {r[:3:2] for r in brute([r for r in rows if r[0] % 100 == 0], rows)}
    found = {(r.query_id, r.vec_id) for r in embedding_neighbours(spark, folder).collect()}
    assert len(found) == len(expected) and len(found & expected) / len(expected) >= 0.9
