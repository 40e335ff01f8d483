"""CSV export parsing, incremental ingest and streaming, checked against brute-force results."""

import csv
import io
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from clientele.operators import features as feat
from clientele.operators import profile
from clientele.plans import ingest, model, streams
from clientele.sources import exports
from clientele.sources.tables import INVOICE_SCHEMA, invoice_lines
from clientele.streaming import features_stream

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
# Made-up export lines, some deliberately broken.
BODY = [
    '5001,100,"MUG, BLUE",2,1-Dec-16,5.0,17.0,UK',
    '5001,200,"SAY ""HI""",1,1-Dec-16,2.5,,UK',
    "5002,300,CAFÉ TIN,3,2-Dec-16,1.5,NA,France",
    "5003,300,LAMP,2x,2-Dec-16,1.5,18,France",
    ",300,LAMP,2,2-Dec-16,1.5,18,France",
    "5004,300,LAMP,2,31-Feb-17,1.5,18,France",
    "5005,300,LAMP",
    "5006,300,LAMP,2,3-Dec-16,abc,18,France",
    "5007,300,LAMP,2,3-Dec-16,1.0,18.5,France",
]


def _file(name, lines, encoding="utf-8", trailing_comma=False, eol="\n", when=0):
    text = eol.join(line + ("," if trailing_comma else "") for line in [HEADER] + lines) + eol
    return (name, datetime(2017, 12, 1, when, tzinfo=timezone.utc), bytearray(text.encode(encoding)))


def _files_df(spark, files):
    return spark.createDataFrame(files, "file_name string, exported_at timestamp, content binary")


def test_parse_both_encodings_and_quarantine(spark):
    files = [_file("a.csv", BODY), _file("b.csv", BODY, "latin-1", True, "\r\n", 1)]
    parsed = exports.parse_export_files(_files_df(spark, files)).persist()
    typed = {(r["file_name"], r["line_number"]): r for r in exports.typed_lines(parsed).collect()}
    bad = {(r["file_name"], r["line_number"]): r["reason"] for r in exports.quarantine(parsed).collect()}
    for f in ("a.csv", "b.csv"):
        assert typed[(f, 1)]["description"] == "MUG, BLUE" and typed[(f, 1)]["customer_id"] == 17
        assert typed[(f, 2)]["description"] == 'SAY "HI"' and typed[(f, 2)]["customer_id"] is None
        assert typed[(f, 3)]["description"] == "CAFÉ TIN" and typed[(f, 3)]["customer_id"] is None
        assert str(typed[(f, 1)]["invoice_date"]) == "2016-12-01"
        assert bad[(f, 4)] == "bad_quantity"
        assert bad[(f, 5)] == "empty_invoice_no"
        assert bad[(f, 6)] == "bad_invoice_date"
        assert bad[(f, 7)] == "field_count"
        assert bad[(f, 8)] == "bad_unit_price"
        assert bad[(f, 9)] == "bad_customer_id"
    assert len(typed) == 6 and len(bad) == 12


def test_parse_matches_python_csv(spark, small):
    files = spark.read.parquet(f"{small}/export_files.parquet")
    got = exports.parse_export_files(files).select("file_name", "line_number", "invoice_no", "stock_code", "description").collect()
    want = {}
    for r in files.collect():
        raw = bytes(r["content"])
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        rows = list(csv.reader(io.StringIO(text)))
        for i, row in enumerate(rows[1:], start=1):
            if len(row) >= 3:
                want[(r["file_name"], i)] = tuple(None if v in ("", "NA") else v for v in row[:3])
    for r in got:
        key = (r["file_name"], r["line_number"])
        if key in want:
            assert (r["invoice_no"], r["stock_code"], r["description"]) == want[key]


def test_missing_header_column_fails(spark):
    files = [("x.csv", datetime(2017, 12, 1, tzinfo=timezone.utc), bytearray(b"InvoiceNo,StockCode\n1,2\n"))]
    try:
        exports.parse_export_files(_files_df(spark, files)).collect()
    except Exception as e:
        assert "lacks required columns" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_incremental_ingest_skips_resends_and_resumes(spark):
    files = [_file("a.csv", BODY[:3], when=0), _file("b.csv", BODY[3:], when=1), _file("a_resend.csv", BODY[:3], when=2), _file("c.csv", BODY[:1], when=3)]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest.ingest_incrementally(spark, _files_df(spark, files[:2]), store, files_per_batch=1).count()
    again = ingest.ingest_incrementally(spark, _files_df(spark, files), store, files_per_batch=1)
    rows = again.collect()
    # a.csv has three valid lines, b.csv only broken ones, c.csv one; the re-send adds nothing.
    assert first == 3
    assert sorted({r["file_name"] for r in rows}) == ["a.csv", "c.csv"]
    assert len(rows) == 4
    assert ingest.ingest_incrementally(spark, _files_df(spark, files), store, files_per_batch=3).count() == 4


def test_many_export_files_take_few_batches(spark, scratch):
    files = [_file(f"{i:02}.csv", [BODY[2], f"6{i:03},300,LAMP,2,3-Dec-16,1.0,18,France"], when=i // 2) for i in range(20)]
    assert ingest.ingest_incrementally(spark, _files_df(spark, files), scratch).count() == 40
    assert spark.read.parquet(f"{scratch}/ledger").select("batch_id").distinct().count() == 1


def test_features_with_exports_equal_recomputation(spark, small, scratch):
    got = ingest.customer_features_with_exports(spark, small, scratch)
    lines = ingest.all_delivered_lines(spark, small, ingest.ingest_incrementally(spark, ingest.export_files(spark, small), f"{scratch}/exports"))
    want = feat.customer_features(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_equal_batch(spark, small, scratch):
    src = f"{scratch}/src"
    invoice_lines(spark, small).repartition(4).write.parquet(src)
    stream = features_stream.invoice_line_stream(spark, src, max_files_per_trigger=1)
    features_stream.run_feature_stream(stream, f"{scratch}/fs").awaitTermination()
    got = features_stream.current_table(spark, f"{scratch}/fs")
    want = feat.customer_features(invoice_lines(spark, small))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    seg = streams.score_segments_stream(spark, small, f"{scratch}/ss")
    want_seg = model.scored_segments(spark, small)
    assert seg.exceptAll(want_seg).count() == 0 and want_seg.exceptAll(seg).count() == 0
    q = streams.line_quality_stream(spark, small, f"{scratch}/qs")
    want_q = profile.line_quality_counts(invoice_lines(spark, small))
    assert q.exceptAll(want_q).count() == 0 and want_q.exceptAll(q).count() == 0


def test_state_outlives_the_application(spark, scratch):
    from clientele.session import ensure_checkpoint_dir, state_dir

    spark.conf.set("clientele.state.dir", scratch)
    try:
        assert state_dir(spark, "job") == f"{scratch}/clientele/job"
        assert not state_dir(spark, "job").startswith(ensure_checkpoint_dir(spark))
    finally:
        spark.conf.unset("clientele.state.dir")


def test_wide_exports_and_long_ids(spark):
    from datetime import datetime

    from clientele.sources import exports

    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country" + "".join(f",Extra{i}" for i in range(40))
    good = '1,10,"a ""b"", c",2,1-Dec-16,1.5,7,France' + "," * 40
    long_id = "1,10,x,2,1-Dec-16,1.5,99999999999999999999,France" + "," * 40
    files = spark.createDataFrame([("wide.csv", datetime(2018, 1, 1), f"{header}\n{good}\n{long_id}\n".encode())], "file_name string, exported_at timestamp, content binary")
    rows = exports.parse_export_files(files).orderBy("line_number").collect()
    assert [r.reason for r in rows] == [None, "bad_customer_id"]
    assert rows[0].description == 'a "b", c' and rows[0].customer_id == 7


def test_streams_read_a_table_in_many_files(spark, small, scratch):
    from clientele.plans import features, streams

    spark.read.parquet(f"{small}/invoice_lines.parquet").repartition(5).write.parquet(f"{scratch}/invoice_lines.parquet")
    streamed = streams.customer_features_stream(spark, scratch, store=f"{scratch}/store")
    expected = features.customer_features(spark, small)
    assert {r.customer_id: r.frequency for r in streamed.collect()} == {r.customer_id: r.frequency for r in expected.collect()}


def test_text_around_quotes_is_kept(spark):
    lines = ['5001,100,"RED" MUG,2,1-Dec-16,5.0,17,UK', '5001,100,"A" OR "B",2,1-Dec-16,5.0,17,UK', '5001,100,"A, B" C,2,1-Dec-16,5.0,17,UK']
    parsed = exports.parse_export_files(_files_df(spark, [_file("a.csv", lines)])).collect()
    assert [r["description"] for r in parsed[:2]] == ['"RED" MUG', '"A" OR "B"']
    assert [r["reason"] for r in parsed] == [None, None, "field_count"]


def test_exports_are_scored_from_a_path(spark, small, tmp_path):
    files = [_file("a.csv", BODY), _file("b.csv", ["6001,300,LAMP,4,5-Dec-16,1.5,17,UK"] * 2, "latin-1", True, "\r\n")]
    for name, _, content in [*files, ("again.csv", None, files[0][2])]:
        (tmp_path / name).write_bytes(content)
    row = ingest.score_csv_exports(spark, str(tmp_path), small, str(tmp_path / "_broken")).collect()
    assert [(r.customer_id, r.gross_revenue, r.frequency, r.total_items, r.recency_days) for r in row] == [(17, 22.0, 2, 10, 0)]
    assert spark.read.parquet(str(tmp_path / "_broken")).count() == 6
    alone = ingest.score_csv_exports(spark, str(tmp_path / "b.csv"), small).collect()
    assert [(r.customer_id, r.gross_revenue) for r in alone] == [(17, 12.0)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.score_csv_exports(spark, str(tmp_path / "missing"), small)


def test_streamed_segments_follow_the_saved_model(spark, small, scratch):
    for table in ("invoice_lines", "scaler_stats"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    centers = spark.read.parquet(f"{small}/centroids.parquet")
    clusters = lambda df: sorted((r.customer_id, r.cluster) for r in df.select("customer_id", "cluster").collect())
    seen = []
    for shift in (0, 5):  # the second model names its clusters differently
        centers.withColumn("cluster", ((F.col("cluster") + shift) % 7).cast("int")).write.mode("overwrite").parquet(f"{scratch}/centroids.parquet")
        seen.append(clusters(streams.score_segments_stream(spark, scratch)))
        assert seen[-1] == clusters(model.scored_segments(spark, scratch))
    assert seen[0] != seen[1]


def test_merge_aggregates_lines_before_it_chooses_customers(spark, scratch, monkeypatch):
    # Deliveries made up for the test: two new orders and a full return, then an older order.
    line = lambda invoice, quantity, day, customer: (invoice, "10", "a", quantity, day, 1.5, customer, "x")
    deliveries = [
        [line("1", 2, date(2017, 1, 1), c) for c in (1, 2, 3)],
        [line("2", 1, date(2017, 2, 1), 1), line("C3", -2, date(2017, 3, 1), 2), line("4", 1, date(2017, 1, 5), 4)],
        [line("5", 1, date(2016, 12, 1), 3)],
    ]
    aggregated, compute = [], feat.customer_features
    monkeypatch.setattr(feat, "customer_features", lambda lines, **kw: aggregated.append(lines) or compute(lines, **kw))
    schema, rows = INVOICE_SCHEMA.replace("invoice_date string", "invoice_date date"), []
    for new in deliveries:
        rows += new
        lines = spark.createDataFrame(rows, schema)
        merged = ingest.merge_features(spark, lines, spark.createDataFrame(new, schema), scratch)
        assert sorted(merged.select(*feat.FEATURE_COLUMNS).collect()) == sorted(compute(lines).collect())
    assert len(aggregated) == 3 and not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in aggregated)
