"""One function of (spark, data folder) for each corpus operator, over its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm.contamination import find_contamination
from martspark.llm.line_dedup import remove_repeated_lines
from martspark.llm.main_text import extract_main_text
from martspark.llm.mixing import mix_sources
from martspark.llm.near_duplicates import near_duplicates
from martspark.llm.packing import pack_documents
from martspark.llm.quality import fit_quality, quality
from martspark.llm.quality_rules import apply_quality_rules, fit_quality_rules
from martspark.llm.ranked_search import rank_documents
from martspark.llm.secrets import find_secrets, fit_secret_model, span_list
from martspark.llm.tables import fold, labelled_texts, read
from martspark.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from martspark.llm.url_filter import judge_urls
from martspark.llm.vector_codes import encode_vectors, fit_codebooks
from martspark.operators.lookup import broadcast_if_small
from martspark.session import configured_checkpoint_dir

#: Which hosts and paths may be crawled.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Labelled documents that a model learns from, at most.
TOXICITY_ROWS = 12_000
QUALITY_ROWS = 6_000
RULE_ROWS = 12_000


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    configured_checkpoint_dir(spark)
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that the corpus keeps elsewhere."""
    configured_checkpoint_dir(spark)
    return remove_repeated_lines(read(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_secret_model(documents))

    def of_kind(kind: int):
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    base = span_list(F.filter("secrets", lambda span: span["kind"] < 3))
    return found.select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good text; a quarter of the ids is held out from learning."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = fit_quality(labelled_texts(documents, labels, "quality", 4, 2, QUALITY_ROWS))
    scored = documents.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), quality(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    configured_checkpoint_dir(spark)
    return near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    rules = fit_quality_rules(labelled_texts(documents, labels, "quality", 4, 2, RULE_ROWS))
    return apply_quality_rules(documents.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    configured_checkpoint_dir(spark)
    mixed = mix_sources(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    configured_checkpoint_dir(spark)
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.col("contamination.digest").alias("items_sha256"),
        "contamination.contaminated",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learned from labelled documents; a fifth of the ids is held out."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return fit_toxicity(labelled_texts(documents, labels, "toxic", 5, 0, TOXICITY_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, and its toxic passages."""
    judged = toxicity(F.col("text"), toxicity_model(spark, data_dir))
    scored = read(spark, data_dir, "documents").select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), judged.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return rank_documents(documents, read(spark, data_dir, "benchmark"), top=10)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its tokens.

    The tokenizers' folder defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, and how far it is from it, also summed by label."""
    configured_checkpoint_dir(spark)
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = encode_vectors(vectors, codebooks).drop("embedding").checkpoint()
    # Beyond the checked size Spark splits the rows of a frequent label in a shuffle join.
    by_label = broadcast_if_small(
        coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), 1_000_000
    )
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
