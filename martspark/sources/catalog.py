"""Publishing results: catalog databases, stored tables and views.

Every version of a stored table is written to a folder of its own, and the
table's name then moves to it.  What an earlier session, or a run that was
stopped, left behind is therefore never in the way, and a failed run leaves
the tables as they were.  Views are published from SQL text, which Spark
analyses again on every read, so a view always sees the current files of the
tables it names.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Names the folder, on shared storage, that stored tables are written to.
FOLDER_SETTING = "spark.martspark.tables.dir"

#: Folders that this process wrote: the current one of each table, and those replaced since.
_current: dict[tuple[str, str], str] = {}
_replaced: list[str] = []


@dataclass(frozen=True)
class StoredTable:
    """What a stored table holds, and the key it is bucketed on, if any."""

    rows: DataFrame
    bucket_key: str | None = None


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def tables_folder(spark: SparkSession) -> str:
    """The folder of stored tables: as set, else the warehouse folder."""
    folder = spark.conf.get(FOLDER_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def replace_tables(
    spark: SparkSession, database: str, tables: Mapping[str, StoredTable], buckets: int = 0
) -> None:
    """Store ``tables`` in ``database``, replacing earlier content.

    All new versions are written before the first name moves.  Between dropping
    the old table and renaming the new one a name is missing for a moment.
    Files of earlier versions stay for those who still read them;
    :func:`remove_replaced_versions` removes them.
    """
    ensure_database(spark, database)
    run = uuid.uuid4().hex
    folder = f"{tables_folder(spark)}/{database}"
    written = []
    try:
        for name, table in tables.items():
            new = f"`{database}`.`{name}__{run}`"
            rows, writer = table.rows, table.rows.write
            if table.bucket_key and buckets > 0:
                rows = rows.repartition(buckets, table.bucket_key)
                writer = rows.write.bucketBy(buckets, table.bucket_key).sortBy(table.bucket_key)
            written.append(new)
            writer.format("parquet").option("path", f"{folder}/{name}/{run}").saveAsTable(new)
    except Exception:
        for new in written:
            spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    for name, new in zip(tables, written, strict=True):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"ALTER TABLE {new} RENAME TO `{database}`.`{name}`")
        if (database, name) in _current:
            _replaced.append(_current[database, name])
        _current[database, name] = f"{folder}/{name}/{run}"


def remove_replaced_versions(spark: SparkSession) -> int:
    """Remove the files of table versions that this process both wrote and replaced; how many.

    Call it when nothing reads them any more.  Versions that earlier processes
    wrote are left alone.
    """
    removed = 0
    while _replaced:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_replaced.pop())
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        removed += bool(files.delete(path, True))
    return removed


def publish_view(spark: SparkSession, database: str, name: str, sql: str) -> None:
    """Publish view ``database.name`` defined by ``sql``, replacing an earlier one."""
    ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql}")
