"""From raw documents to a training mix: the stages of the corpus pipeline.

Each stage takes the documents that the one before it kept, and is written to
the checkpoint folder before the next one starts, so a stopped run never
repeats a finished stage's work within the run.  All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.contamination import find_contamination
from martspark.llm.line_dedup import remove_repeated_lines
from martspark.llm.mixing import mix_sources
from martspark.llm.near_duplicates import without_near_duplicates
from martspark.llm.queries import toxicity_model
from martspark.llm.tables import read
from martspark.llm.toxicity import toxicity
from martspark.session import checkpoint_root, configured_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    score = toxicity(F.col("text"), toxicity_model(spark, sf_dir))["score"]
    return docs.withColumn("__toxicity", score).filter("__toxicity < 0.5").drop("__toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that the corpus keeps elsewhere; those left without a word go."""
    configured_checkpoint_dir(spark)
    cleaned = remove_repeated_lines(docs).filter("removed = 0 or removed < lines")
    length = F.when(F.col("removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.withColumn("n_chars", F.coalesce(length, "n_chars")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, and one of rows that repeat id and text.

    Wordless texts, null ones included, have no near copies.
    """
    configured_checkpoint_dir(spark)
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold a benchmark's passages."""
    configured_checkpoint_dir(spark)
    found = find_contamination(docs, read(spark, sf_dir, "benchmark"), into="__found")
    return found.filter("not __found.contaminated").drop("__found")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, one row for each copy, with the copy's number from 1."""
    configured_checkpoint_dir(spark)
    taken = mix_sources(docs).filter("copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
