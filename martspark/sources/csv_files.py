"""Loading the raw layer from source CSV files.

Each source file is comma-separated UTF-8 text with a header.  Fields are
taken by position as text: optional double quotes, doubled quotes as
escapes, line breaks inside quotes, spaces outside quotes trimmed and kept
inside, and empty or ``NULL`` fields read as NULL.  Column names come from
the header, normalised so they are valid unquoted identifiers.

Every file is checked (present, non-empty, header names distinct) before
any table is replaced, and each table is then overwritten in full, so a
rerun, including one after a stop part-way, leaves every table holding
exactly its file's rows.  A malformed or ragged record fails its table's
load.  Parsing and writing run on the executors; only headers and a few numbers
for each split of a file reach the driver.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martspark.sources.catalog import StoredTable, replace_tables
from martspark.sources.csv_records import REGULAR, numbered_lines, records
from martspark.sources.raw import RAW_TABLES

# Source file of each raw table.
DEFAULT_SOURCE_FILES = {
    "raw_orders": "orders.csv",
    "raw_customers": "customers.csv",
    "raw_order_items": "order_items.csv",
    "raw_order_payments": "order_payments.csv",
    "raw_order_reviews": "order_reviews.csv",
    "raw_products": "products.csv",
    "raw_sellers": "sellers.csv",
    "raw_geolocation": "geolocation.csv",
    "raw_category_translation": "category_translation.csv",
}

# Field texts read as NULL.
NULL_TOKENS = ("", "NULL")

CSV_OPTIONS = {
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}


def normalized_name(name: Column) -> Column:
    """A header field as a column name.

    Outer white space removed, upper-cased, each run of characters outside
    ``A-Z``, ``0-9`` and ``_`` replaced by one ``_``, and ``C_`` put before a
    leading digit: ``' Unit price (R$) '`` gives ``UNIT_PRICE_R_`` and
    ``'2nd'`` gives ``C_2ND``.
    """
    cleaned = F.regexp_replace(
        F.upper(F.regexp_replace(name, r"^\s+|\s+$", "")), "[^A-Z0-9_]+", "_"
    )
    return F.when(cleaned.rlike("^[0-9]"), F.concat(F.lit("C_"), cleaned)).otherwise(cleaned)


def headers_frame(spark: SparkSession, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, position, source_name)`` rows, positions counted from 1."""
    rows = [
        (table, position, name)
        for table, names in headers.items()
        for position, name in enumerate(names, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, source_name string")


def normalize_column_names(headers: DataFrame) -> DataFrame:
    """Add ``column_name`` to header rows; two fields of one table giving the same name fail.

    The collision check is an action over the header rows only.
    """
    named = headers.select(
        "table_name", "position", "source_name",
        normalized_name(F.col("source_name")).alias("column_name"),
    )
    clashes = (
        named.groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list("source_name").alias("sources"))
        .where(F.col("n") > 1)
        .limit(20)
        .collect()
    )
    if clashes:
        detail = "; ".join(f"{r.table_name}.{r.column_name} <- {r.sources}" for r in clashes)
        raise ValueError(f"header fields collide after normalising: {detail}")
    return named


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header fields of one source file; a missing or empty file is an error."""
    first = spark.read.options(**CSV_OPTIONS).option("header", "false").csv(path).limit(1).collect()
    if not first or not any(v is not None for v in first[0]):
        raise ValueError(f"source file {path} is empty")
    return [v if v is not None else "" for v in first[0]]


def read_source_csv(
    spark: SparkSession, path: str, column_names: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """All records of one source file as text columns, by position, failing on malformed rows.

    ``multi_line`` allows line breaks inside quoted fields; a file read that
    way is parsed by one task.
    """
    schema = StructType([StructField(n, StringType(), True) for n in column_names])
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multi_line else "false")
        .schema(schema)
        .csv(path)
    )
    return df.select(*_fields(column_names), F.col("_metadata.file_name").alias("_source_file"))


def _fields(column_names: Sequence[str]) -> list[Column]:
    """The columns as text, with NULL for its tokens."""
    return [F.when(~F.col(f"`{n}`").isin(*NULL_TOKENS), F.col(f"`{n}`")).alias(n) for n in column_names]


def read_source_records(lines: DataFrame, path: str, column_names: Sequence[str]) -> DataFrame | None:
    """What :func:`read_source_csv` reads with ``multi_line``, parsed by many tasks.

    ``lines`` are the file's :func:`numbered_lines`.  None if the file has quotes
    in places where they enclose no field; their pairs do not show its records.
    """
    found = records(lines)
    if not found.where(~F.col("record").rlike(REGULAR)).isEmpty():
        return None
    schema = ", ".join(f"`{n}` string" for n in column_names)
    fields = F.from_csv("record", schema, {**CSV_OPTIONS, "mode": "FAILFAST", "multiLine": "true"})
    return found.select(fields.alias("fields")).select("fields.*").select(
        *_fields(column_names), F.lit(posixpath.basename(path)).alias("_source_file")
    )


def has_inner_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the file runs over several lines.

    Quotes come in pairs, so a line with an odd number of them starts or ends
    inside a field.  The scan is split across tasks.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def with_lineage(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Append ``_loaded_at`` (one instant per load run) before ``_source_file``."""
    data = [c for c in df.columns if c != "_source_file"]
    return df.select(
        *(F.col(f"`{c}`") for c in data),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
        "_source_file",
    )


def load_raw_layer(
    spark: SparkSession,
    source_dir: str,
    database: str = "raw",
    files: Mapping[str, str] | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load the nine source files into raw tables of ``database``, replacing earlier loads.

    Returns one row per table: ``table_name``, ``source_file`` and
    ``rows_loaded``, counted from the stored table.  Files are split across
    tasks, except those with line breaks inside fields and stray quotes.  All tables are written before any is
    replaced, so a malformed record leaves every earlier table as it was.
    """
    files = dict(files or DEFAULT_SOURCE_FILES)
    missing = [t for t in RAW_TABLES if t not in files]
    if missing:
        raise ValueError(f"no source file configured for {missing}")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    base = source_dir.rstrip("/")

    # Check every file and its header before replacing anything.
    headers = {t: read_header(spark, f"{base}/{files[t]}") for t in RAW_TABLES}
    named = normalize_column_names(headers_frame(spark, headers)).collect()
    columns = {t: [r.column_name for r in sorted((r for r in named if r.table_name == t), key=lambda r: r.position)] for t in RAW_TABLES}

    tables, kept = {}, []
    try:
        for table in RAW_TABLES:
            path = f"{base}/{files[table]}"
            rows, broken = None, has_inner_line_breaks(spark, path)
            if broken:
                kept.append(numbered_lines(spark, path))
                rows = read_source_records(kept[-1], path, columns[table])
            if rows is None:
                rows = read_source_csv(spark, path, columns[table], multi_line=broken)
            tables[table] = StoredTable(with_lineage(rows, loaded_at))
        replace_tables(spark, database, tables)
    finally:
        for lines in kept:
            lines.unpersist()

    parts = [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(t).alias("table_name"), F.lit(files[t]).alias("source_file"), "rows_loaded"
        )
        for t in RAW_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def raw_table_headers(raw: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """The header each raw table's source file carries: its data column names."""
    return {
        name: [c for c in df.columns if c not in ("_loaded_at", "_source_file")]
        for name, df in raw.items()
    }
