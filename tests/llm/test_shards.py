import zlib
from collections import Counter

from clientele.llm.shards import shuffled_shards, with_slots, write_shards


def test_every_row_gets_its_own_slot(spark, odd):
    rows = shuffled_shards(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    text = lambda d: (d.text or "").encode()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((d.doc_id, len(text(d)) + 16, zlib.crc32(text(d))) for d in docs)
    slots = {}
    for r in rows:
        assert 0 <= r.shard < 40
        assert r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 40 for r in rows) < len(rows) / 10


def test_small_buckets_keep_slots_whole_and_mix_rows(spark, make_docs, scratch):
    docs = make_docs(["same text"] * 300 + [None, ""] + [(5, "an id again")] * 4)
    for run in "ab":
        write_shards(docs, f"{scratch}/{run}", shards=3, bucket_bytes=500)
    first, again = (with_slots(spark.read.parquet(f"{scratch}/{run}")).collect() for run in "ab")
    key = lambda r: (r.shard, r.slot)
    assert [(*key(r), r.doc_id, r.text) for r in sorted(first, key=key)] == [(*key(r), r.doc_id, r.text) for r in sorted(again, key=key)]
    assert Counter(r.text for r in first) == {"same text": 300, None: 1, "": 1, "an id again": 4}
    assert len({r.bucket for r in first}) > 5
    order = [r.doc_id for r in sorted(first, key=key)]
    assert order != sorted(order)


def test_empty_table(spark, make_docs, scratch):
    write_shards(make_docs([]), f"{scratch}/none", shards=3)
    schema = "doc_id bigint, text string, place bigint, shard int, bucket int"
    assert with_slots(spark.read.schema(schema).parquet(f"{scratch}/none")).count() == 0
