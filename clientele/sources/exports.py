"""Typed invoice lines from delivered CSV export files.

Each delivered file is one row holding its raw bytes. Decoding, splitting into
lines, header normalization, field splitting and
validation are native expressions, so a file never leaves the task that reads
it and no file is parsed by Python code. Lines that fail validation go to a
quarantine with their file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day_text

REQUIRED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

TYPED_SCHEMA = (
    "file_name string, line_number int, invoice_no string, stock_code string, description string, "
    "quantity bigint, invoice_date date, unit_price double, customer_id bigint, country string"
)

# A comma and the field after it: quoted throughout, with doubled quotes inside, or plain.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*+)'

# Texts that mean "missing" in a field.
MISSING_TOKENS = ["", "NA"]

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"


def snake_case(name: Column) -> Column:
    """Header name to snake_case, keeping acronyms whole (CustomerID → customer_id, UnitPrice → unit_price)."""
    s = F.regexp_replace(name, r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, r"[\s\-]+", "_")
    return F.lower(F.trim(s))


def decode_content(content: Column) -> Column:
    """UTF-8 when the bytes are valid UTF-8, else Latin-1."""
    return F.when(F.is_valid_utf8(content.cast("string")), F.decode(content, "UTF-8")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array, however many (quotes removed, doubled quotes unescaped)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    bare = lambda f: F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.startswith('"') & f.rlike(rf"\A{_QUOTED}\z"), bare(f)).otherwise(f))


def _missing(x: Column) -> Column:
    return F.when(x.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(x)


def parse_export_files(files: DataFrame) -> DataFrame:
    """Every data line of every file with its typed values and a rejection reason (NULL when valid).

    Fails the job when a file's header lacks one of the eight required names.
    """
    text = decode_content(F.col("content"))
    per_file = files.select("file_name", text.alias("text"))
    header_line = F.split(F.col("text"), r"\r?\n", 2).getItem(0)
    names = F.transform(split_fields(header_line), lambda n: F.coalesce(snake_case(n), F.lit("")))
    per_file = per_file.select("file_name", "text", names.alias("names"))
    missing = F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("names"))
    per_file = per_file.withColumn(
        "names",
        F.when(F.size(missing) == 0, F.col("names")).otherwise(
            F.raise_error(F.concat(F.lit("export file lacks required columns: "), F.col("file_name")))
        ),
    )
    # Split into lines once per file, dropping the empty piece after a final line break,
    # so the exploded rows carry only their own line (never the whole file text).
    arr = F.split(F.col("text"), r"\r?\n")
    arr = F.when(F.element_at(arr, -1) == "", F.slice(arr, 1, F.size(arr) - 1)).otherwise(arr)
    lines = per_file.select("file_name", "names", arr.alias("lines")).select(
        "file_name", "names", F.posexplode("lines").alias("pos", "line")
    )
    lines = lines.filter(F.col("pos") > 0).withColumn("fields", split_fields(F.col("line")))

    def field(name: str) -> Column:
        return _missing(F.try_element_at("fields", F.array_position(F.col("names"), F.lit(name)).cast("int")))

    typed = lines.select(
        "file_name",
        F.col("pos").cast("int").alias("line_number"),
        "line",
        (F.size("fields") == F.size("names")).alias("_count_ok"),
        *[field(c).alias("_" + c) for c in REQUIRED_COLUMNS],
    )
    q, p, c, d = F.col("_quantity"), F.col("_unit_price"), F.col("_customer_id"), F.col("_invoice_date")
    customer = c.try_cast("decimal(38,4)").try_cast("bigint")
    date = parse_day_text(d)
    reason = (
        F.when(~F.col("_count_ok"), F.lit("field_count"))
        .when(F.col("_invoice_no").isNull(), F.lit("empty_invoice_no"))
        .when(~F.coalesce(q.rlike(_INTEGER), F.lit(False)) | q.try_cast("bigint").isNull(), F.lit("bad_quantity"))
        .when(~F.coalesce(p.rlike(_NUMBER), F.lit(False)), F.lit("bad_unit_price"))
        .when(c.isNotNull() & (~c.rlike(_INTEGRAL) | customer.isNull()), F.lit("bad_customer_id"))
        .when(date.isNull(), F.lit("bad_invoice_date"))
    )
    return typed.select(
        "file_name",
        "line_number",
        "line",
        reason.alias("reason"),
        F.col("_invoice_no").alias("invoice_no"),
        F.col("_stock_code").alias("stock_code"),
        F.col("_description").alias("description"),
        q.try_cast("bigint").alias("quantity"),
        date.alias("invoice_date"),
        p.try_cast("double").alias("unit_price"),
        customer.alias("customer_id"),
        F.col("_country").alias("country"),
    )


def typed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*[f.split(" ")[0] for f in TYPED_SCHEMA.split(", ")])


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "reason", "line")
