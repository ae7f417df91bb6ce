"""Message jobs: load the labelled messages, terms, hashed counts and the spam classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.operators import text
from tastekit.operators.metrics import confusion
from tastekit.operators.ratings import holdout_split
from tastekit.runtime import materialize, read_table
from tastekit.sources.messages import label_messages


# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.

LABELLED_MESSAGES_SQL = """
SELECT line_id AS doc_id, line AS text,
       CAST(CASE source WHEN 'spam.txt' THEN 1.0 WHEN 'ham.txt' THEN 0.0 END AS DOUBLE) AS label
FROM message_lines
"""

MESSAGE_TERMS_SQL = """
SELECT line_id AS doc_id, string_split(line, ' ') AS tokens,
       CAST(len(string_split(line, ' ')) AS INTEGER) AS n_tokens
FROM message_lines
"""


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per message line: spam 1.0, ham 0.0."""
    return label_messages(read_table(spark, data_dir, "message_lines"))


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of every message, split on single spaces."""
    return text.tokenize(load_messages(spark, data_dir))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse raw term counts of every message in 10,000 hashed buckets."""
    return text.hashed_term_counts(load_messages(spark, data_dir))


def train_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier; return its non-zero weights per hashed bucket."""
    model = text.fit_spam_classifier(load_messages(spark, data_dir))
    return text.model_weights(model, spark)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled messages, then label every message."""
    messages = load_messages(spark, data_dir)
    model = text.fit_spam_classifier(messages)
    return text.classify(model, messages).select("doc_id", "label", F.col("prediction").cast("double"))


def spam_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the spam classifier does on messages it has not seen, next to always giving the more frequent label.

    The split goes by the text, so all copies of a spam text are on one side
    and none is tested that was learned from.
    """
    split = materialize(holdout_split(load_messages(spark, data_dir), keys=("text",)), "message-split")
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    counts = train.agg(F.count("*").alias("n_train"), (F.count_if(F.col("label") == 1) * 2 > F.count("*")).alias("mostly_spam")).first()
    scored = text.classify(text.fit_spam_classifier(train), test)
    found, spam, ham = F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")
    return confusion(scored).select(
        F.lit(counts["n_train"]).cast("long").alias("n_train"), (spam + ham).alias("n_test"), spam.alias("n_test_spam"), "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp") + F.col("tn"), spam + ham).alias("accuracy"), F.try_divide("tp", found).alias("precision"),
        F.try_divide("tp", spam).alias("recall"), F.try_divide(spam if counts["mostly_spam"] else ham, spam + ham).alias("baseline_accuracy"),
    )
