"""Loading source CSV files into raw tables, and header normalisation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martspark.plans import staging
from martspark.sources import csv_files, csv_records
from martspark.sources.raw import RAW_TABLES
from tests.rawdata import RAW_COLUMNS


def _write_sources(folder: str, overrides: dict[str, str] | None = None) -> None:
    overrides = overrides or {}
    for table in RAW_TABLES:
        name = csv_files.DEFAULT_SOURCE_FILES[table]
        header = ",".join(RAW_COLUMNS[table])
        body = overrides.get(table, ",".join("v" for _ in RAW_COLUMNS[table]) + "\n")
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body if body.startswith("\ufeff") or table in overrides and body == "" else header + "\n" + body)


def test_normalized_names(spark):
    headers = csv_files.headers_frame(spark, {"t": [" Unit price (R$) ", "2nd", "order_id", "a-b  c"]})
    got = [r.column_name for r in csv_files.normalize_column_names(headers).orderBy("position").collect()]
    assert got == ["UNIT_PRICE_R_", "C_2ND", "ORDER_ID", "A_B_C"]


def test_colliding_names_fail(spark):
    headers = csv_files.headers_frame(spark, {"t": ["a b", "a-b"]})
    with pytest.raises(ValueError, match="collide"):
        csv_files.normalize_column_names(headers)


def test_load_dialect_lineage_and_reload(spark):
    folder = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    # Review rows made up for the test: quoting, NULL tokens, CR LF and blanks.
    reviews = (
        '"r1","o1","5","","NULL","2018-01-01 00:00:00","2018-01-02 00:00:00"\n'
        '"r2","o2","4",  NULL  ,"ok, ""thanks""\r\nbye","2018-01-01 00:00:00","2018-01-02 00:00:00"\n'
        '"r3","o3","3",,"  ","2018-01-01 00:00:00","2018-01-02 00:00:00"\n'
    )
    _write_sources(folder, {"raw_order_reviews": reviews})
    stamp = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    db = "raw_load_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/db'")
    for _ in range(2):
        summary = {r.table_name: r.rows_loaded for r in csv_files.load_raw_layer(spark, folder, db, loaded_at=stamp).collect()}
    assert summary["raw_order_reviews"] == 3 and summary["raw_orders"] == 1
    rows = {r.REVIEW_ID: r for r in spark.table(f"{db}.raw_order_reviews").collect()}
    assert rows["r1"].REVIEW_COMMENT_TITLE is None and rows["r1"].REVIEW_COMMENT_MESSAGE is None
    assert rows["r2"].REVIEW_COMMENT_TITLE is None
    assert rows["r2"].REVIEW_COMMENT_MESSAGE == 'ok, "thanks"\r\nbye'
    assert rows["r3"].REVIEW_COMMENT_MESSAGE == "  "
    assert rows["r3"]._source_file == "order_reviews.csv"
    assert {r._loaded_at for r in rows.values()} == {stamp.replace(tzinfo=None)}
    staged = staging.stg_order_reviews(spark.table(f"{db}.raw_order_reviews"))
    assert staged.where(F.col("review_id") == "r3").first().review_comment_message == ""


def test_ragged_empty_and_missing_files_fail(spark):
    folder = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    _write_sources(folder, {"raw_sellers": "s1,1,x\n"})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS raw_bad LOCATION '{folder}/db'")
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        csv_files.load_raw_layer(spark, folder, "raw_bad")
    empty = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    _write_sources(empty, {"raw_products": ""})
    with pytest.raises(ValueError, match="empty"):
        csv_files.load_raw_layer(spark, empty, "raw_bad")
    missing = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    _write_sources(missing)
    os.remove(os.path.join(missing, csv_files.DEFAULT_SOURCE_FILES["raw_sellers"]))
    with pytest.raises(Exception, match="(?i)path|exist"):
        csv_files.load_raw_layer(spark, missing, "raw_bad")


def test_byte_order_mark_header_stages_the_same(spark):
    folder = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    bom = "\ufeffproduct_category_name,product_category_name_english\ncat,category \n"
    _write_sources(folder, {"raw_category_translation": bom})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS raw_bom LOCATION '{folder}/db'")
    csv_files.load_raw_layer(spark, folder, "raw_bom").collect()
    staged = staging.stg_category_translation(spark.table("raw_bom.raw_category_translation"))
    assert [tuple(r) for r in staged.collect()] == [("cat", "category")]


def test_fields_with_line_breaks_are_read_by_many_tasks(spark, tmp_path):
    # Rows made up for the test: long and short fields with line breaks, quotes and blanks.
    texts = ["plain", "", "two\nlines", 'say ""so""\r\n\r\n, or not', "  ", '""\n""', "far\n" * 300, "x,\n,"]
    path = f"{tmp_path}/made_up.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n" + '"ID","TEXT","END"\n')
        file.writelines(f'"{i}", "{texts[i % 8]}" ,é{i}\r\n' + "\n" * (i % 50 == 0) for i in range(400))
    whole = csv_files.read_source_csv(spark, path, ["ID", "TEXT", "END"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # shorter than some fields
    try:
        lines = csv_records.numbered_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 50
        split = csv_files.read_source_records(lines, path, ["ID", "TEXT", "END"])
        assert split.count() == 400
        assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        lines.unpersist()


def test_stray_quotes_are_left_to_one_task(spark, tmp_path):
    path = f"{tmp_path}/made_up.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write('ID,TEXT\n1,5" pipe\n2,"a\nb"\n3,c\n')  # made up for the test
    lines = csv_records.numbered_lines(spark, path)
    assert csv_files.read_source_records(lines, path, ["ID", "TEXT"]) is None
    lines.unpersist()
