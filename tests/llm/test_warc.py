import base64
import hashlib

import pytest

from clientele.llm.warc import archived_pages, original_records, read_archive, write_archive

PAGES = "page_id bigint, url string, html string, header string"


def expected(pages, least=0):
    latest = {}
    for page, html in pages:
        latest[html or ""] = max(page, latest.get(html or "", page))
    for page, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= least and latest[html or ""] != page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield page, len(data), digest, "revisit" if revisit else "response", latest[html or ""] if revisit else None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_table(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html").collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(archived_pages(spark, data_dir).collect(), key=key) == sorted(expected(pages), key=key)


def test_records_are_whole_and_payloads_stored_once(spark, scratch):
    # made-up pages: equal, empty, missing and repeated ones, and an address with a line break
    rows = [(1, "http://a", "<p>ü</p>"), (2, "http://b\r\nX: y", "<p>ü</p>"), (3, None, None), (4, "http://d", ""), (5, "http://e", "long " * 9000), (5, "http://e", "long " * 9000)]
    write_archive(spark.createDataFrame([(*r, "a clashing column") for r in rows], PAGES), f"{scratch}/a", least_bytes=1)
    archive = read_archive(spark, f"{scratch}/a")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive.collect()]
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(got, key=key) == sorted(expected([(r[0], r[2]) for r in rows], 1), key=key)
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    record = {r.page_id: bytes(r.record) for r in original_records(archive).collect()}[2]
    header, _, body = record.partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\n") and b"\r\nX: y" not in header
    assert f"Content-Length: {len('<p>ü</p>'.encode())}".encode() in header
    assert body == "<p>ü</p>\r\n\r\n".encode()


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0
