"""Turns raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.llm import decontamination, jaccard, packing, secrets, tokens, toxicity
from tastekit.llm.words import small_batches
from tastekit.runtime import materialize, read_table


KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, which only rows with equal id and text share.

    It is the id itself where one row alone has it. Rows without an id, or with
    one that others have too, get a hash of id and text; these keys are larger.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_repeated"))
    of_row = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    own = F.col("doc_id").between(0, (1 << 62) - 1) & F.col("_repeated").isNull()
    return docs.join(materialize(repeated, "repeated-ids"), "doc_id", "left").select(*docs.columns, F.when(own, F.col("doc_id")).otherwise(of_row).alias(KEY))


def _by_key(keyed: DataFrame) -> DataFrame:
    """Key, as ``doc_id``, and text of each row."""
    return keyed.select(F.col(KEY).alias("doc_id"), "text")


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The rows whose key is not among the ``doc_id`` of ``found``."""
    return keyed.join(found.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is under one half."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    with small_batches(spark):
        return materialize(toxicity.score_toxicity(docs, model).where("score < 0.5").select(*docs.columns), "not-toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of rows that repeat both id and text."""
    keyed = _keyed(docs)
    copies = materialize(jaccard.similar_groups(_by_key(keyed)).where("component_id <> doc_id"), "near-copies")
    return _without(keyed, copies).dropDuplicates([KEY]).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    keyed = _keyed(docs)
    found = decontamination.find_passages(_by_key(keyed), read_table(spark, sf_dir, "benchmark"))
    with small_batches(spark):
        return _without(keyed, materialize(found, "benchmark-passages")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked and its length brought up to date."""
    keyed = _keyed(docs).withColumnsRenamed({"doc_id": "_given_id", KEY: "doc_id"})
    masked = secrets.mask_secrets(keyed).withColumns({"doc_id": F.col("_given_id"), "n_chars": F.length("text").cast("long")})
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece with its place."""
    with small_batches(spark):
        pieces = materialize(packing.cut_pieces(docs, tokens.default_tokenizer()), "pieces")
    return packing.pack_pieces(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each works on what the stage before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
