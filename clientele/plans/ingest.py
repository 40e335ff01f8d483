"""Ingesting delivered CSV exports, once or incrementally, and merging their
lines into the maintained customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.codes import is_return
from ..functions.dates import parse_day_text
from ..operators import features as feat
from ..operators.clean import prod_kept
from ..session import path_exists, stored
from ..sources import exports
from ..sources.tables import INVOICE_COLUMNS, export_files, invoice_lines
from .model import segment_scorer
from .workspace import job_dir

# Files parsed per incremental batch: enough to keep a cluster busy, and all that a stop can cost.
FILES_PER_BATCH = 1000
FILES_PER_TASK = 8


def ingest_export_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every delivered export into typed lines and a quarantine of broken lines.

    Writes ``lines`` and ``quarantine`` tables under ``out_dir`` and returns the
    typed lines read back.
    """
    out_dir = out_dir or job_dir(spark, "export_ingest", data_dir)
    parsed = exports.parse_export_files(export_files(spark, data_dir)).persist()
    exports.typed_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/lines")
    exports.quarantine(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/lines")


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """`file_name` and `content` of one CSV file or of all files in a folder; files with the same bytes are read as one.

    A path that is missing or can't be read fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_name"), "content")
    once = files.groupBy(F.sha2("content", 256).alias("sha")).agg(F.min("file_name").alias("file_name")).select("file_name")
    return files.join(once, "file_name", "left_semi")


def score_csv_exports(spark: SparkSession, path: str, model_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """What is each customer in these CSV exports worth, and in which segment? From the files at a path alone.

    `model_dir` holds the saved model's tables. Broken lines go to a table in `quarantine_dir`
    with their file, line number and reason.
    """
    parsed = stored(exports.parse_export_files(read_export_folder(spark, path)))
    exports.quarantine(parsed).write.mode("overwrite").parquet(quarantine_dir or job_dir(spark, "export_quarantine", path))
    return segment_scorer(spark, model_dir)(feat.customer_features(exports.typed_lines(parsed)))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def ingest_incrementally(spark: SparkSession, files: DataFrame, store: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest files in delivery order, each distinct content once, resumable after a stop.

    The ledger (``store/ledger``) records every handled file with its content
    hash and batch number; it is written after the batch's lines, so it is the
    commit point. A batch interrupted before its ledger entry is recomputed with
    the same files and number on the next run and overwrites its own partial
    output, so nothing is lost or counted twice. A file whose bytes equal those
    of an earlier file in (exported_at, file_name) order is a re-send and adds
    no lines.

    Batches are chosen from names, times and hashes alone. Each then reads the contents
    of its own time span, spread over the tasks.
    """
    hashed = files.select("file_name", "exported_at", "content", F.sha2(F.col("content"), 256).alias("sha"))
    ledger = _read_or_none(spark, f"{store}/ledger")
    new = hashed if ledger is None else hashed.join(ledger.select("file_name"), "file_name", "left_anti")
    listed = stored(new.select("file_name", "exported_at", "sha"))
    while True:
        pending = listed if ledger is None else listed.join(ledger.select("file_name"), "file_name", "left_anti")
        batch = pending.orderBy("exported_at", "file_name").limit(files_per_batch).persist()
        size, since, until = batch.agg(
            F.count("*"), F.min("exported_at").cast("string"), F.max("exported_at").cast("string")
        ).first()
        if not size:
            batch.unpersist()
            break
        batch_id = 0 if ledger is None else (ledger.agg(F.max("batch_id")).collect()[0][0] + 1)
        first = Window.partitionBy("sha").orderBy("exported_at", "file_name")
        marked = batch.withColumn("resend", F.row_number().over(first) > 1)
        if ledger is not None:
            seen = ledger.filter(~F.col("resend")).select("sha").distinct().withColumn("seen", F.lit(True))
            marked = marked.join(seen, "sha", "left").withColumn("resend", F.col("resend") | F.coalesce("seen", F.lit(False))).drop("seen")
        marked = marked.persist()
        span = F.col("exported_at").isNull() | F.col("exported_at").between(F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp"))
        fresh = marked.filter(~F.col("resend")).select(F.col("file_name").alias("name"), F.col("sha").alias("hash"))
        contents = hashed.where(span).join(fresh, (F.col("file_name") == F.col("name")) & F.col("sha").eqNullSafe(F.col("hash")), "left_semi")
        contents = contents.repartition(-(-size // FILES_PER_TASK), "file_name").dropDuplicates(["file_name", "sha"])
        parsed = exports.parse_export_files(contents).persist()
        exports.typed_lines(parsed).write.mode("overwrite").parquet(f"{store}/lines/batch_id={batch_id}")
        exports.quarantine(parsed).write.mode("overwrite").parquet(f"{store}/quarantine/batch_id={batch_id}")
        marked.select("file_name", "exported_at", "sha", "resend").write.mode("overwrite").parquet(
            f"{store}/ledger/batch_id={batch_id}"
        )
        for df in (parsed, marked, batch):
            df.unpersist()
        ledger = _read_or_none(spark, f"{store}/ledger")
    if not path_exists(spark, f"{store}/lines"):
        return spark.createDataFrame([], exports.TYPED_SCHEMA)
    return spark.read.schema(exports.TYPED_SCHEMA + ", batch_id int").parquet(f"{store}/lines").drop("batch_id")


def incremental_export_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed lines of every non-re-sent export file, ingested incrementally."""
    store = store or job_dir(spark, "export_store", data_dir)
    return ingest_incrementally(spark, export_files(spark, data_dir), store)


def all_delivered_lines(spark: SparkSession, data_dir: str, export_lines: DataFrame) -> DataFrame:
    """invoice_lines plus the ingested export lines, dates parsed, in one column layout."""
    base = invoice_lines(spark, data_dir).withColumn("invoice_date", parse_day_text(F.col("invoice_date")))
    return base.unionByName(export_lines.select(*INVOICE_COLUMNS))


def merge_features(
    spark: SparkSession, lines: DataFrame, new_lines: DataFrame, store: str
) -> DataFrame:
    """Bring the maintained feature table up to date with ``new_lines`` (already part of ``lines``).

    Customers with new lines are recomputed from all their lines and replace
    their old rows (or are dropped when they now fail the heavy-returner
    filter); new customers are added; every other customer keeps its row with
    recency shifted by the change of the recency anchor. Each merge writes a new
    table version and then records it, so a rerun after a stop redoes the same
    version.
    """
    log = _read_or_none(spark, f"{store}/versions")
    # The last version's anchor covers the other lines.
    undated = lines if log is None else new_lines
    anchor = prod_kept(undated).filter(~is_return(F.col("invoice_no"))).agg(F.max("invoice_date")).collect()[0][0]
    if log is None:
        version, old, old_anchor = 0, None, None
    else:
        last = log.orderBy(F.desc("version")).first()
        version, old_anchor = last["version"] + 1, last["anchor"]
        anchor = max((day for day in (anchor, old_anchor) if day), default=None)
        old = spark.read.parquet(f"{store}/features/version={last['version']}")
    affected = prod_kept(new_lines).select("customer_id").distinct()
    if old is None:
        merged = feat.customer_features(lines)
    else:
        # Stored before the join, or Spark joins the lines and gathers all those of a large account in one task.
        fresh = stored(feat.customer_features(lines, anchor=F.lit(anchor))).join(affected, "customer_id", "left_semi")
        shift = (anchor - old_anchor).days
        kept = old.join(affected, "customer_id", "left_anti").withColumn(
            "recency_days", (F.col("recency_days") + F.lit(shift)).cast("int")
        )
        merged = kept.unionByName(fresh)
    merged.write.mode("overwrite").parquet(f"{store}/features/version={version}")
    spark.createDataFrame([(version, anchor)], "version int, anchor date").write.mode("append").parquet(f"{store}/versions")
    return spark.read.parquet(f"{store}/features/version={version}")


def customer_features_with_exports(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Customer features over invoice_lines and every ingested export line, maintained by merge.

    When invoice_lines itself has changed, the table is built anew.
    """
    store = store or job_dir(spark, "features_with_exports", data_dir, "invoice_lines")
    export_lines = ingest_incrementally(spark, export_files(spark, data_dir), f"{store}/exports")
    lines = all_delivered_lines(spark, data_dir, export_lines)
    log = _read_or_none(spark, f"{store}/versions")
    if log is None:
        # First run: the table over invoice_lines alone, then the export lines merged in.
        merge_features(spark, all_delivered_lines(spark, data_dir, export_lines.limit(0)), export_lines.limit(0), store)
    merged_files = _read_or_none(spark, f"{store}/merged_files")
    pending = export_lines if merged_files is None else export_lines.join(merged_files, "file_name", "left_anti")
    if not pending.isEmpty():
        merge_features(spark, lines, pending, store)
        pending.select("file_name").distinct().write.mode("append").parquet(f"{store}/merged_files")
    last = spark.read.parquet(f"{store}/versions").agg(F.max("version")).collect()[0][0]
    return spark.read.parquet(f"{store}/features/version={last}").select(*feat.FEATURE_COLUMNS)
