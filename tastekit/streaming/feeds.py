"""Streaming jobs over the raw feeds: load, merge, audit, summarise, upsert and classify.

Each ``start_*`` function takes a streaming DataFrame of raw rows (from
``spark.readStream`` over a landing folder, a message bus, ...), starts a
Structured Streaming query and returns it. Its progress lives in
``checkpoint``; restarting with the same checkpoint resumes after the last
finished micro-batch, and a micro-batch that was cut short is replayed into
the same ``batch_id`` folder (see :mod:`tastekit.streaming.tables`), so no
row is lost or written twice.

The matching ``current_*`` function reads the table a job keeps, merged to
its current state. The parsing, validation and merge rules are the batch
jobs' own, so a stream that has seen every row gives the batch result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tastekit.merged_table import MergedTable
from tastekit.operators import purchases as purchase_ops
from tastekit.operators import survey as survey_ops
from tastekit.operators import text
from tastekit.sources.messages import label_messages
from tastekit.sources.movies import (
    CURRENT_RATING_SCHEMA,
    REJECT_SCHEMA,
    merge_latest_ratings,
    movie_load_audit,
    parse_movie_lines,
)
from tastekit.sources.parsed import Parsed
from tastekit.sources.purchases import parse_purchase_lines
from tastekit.sources.survey import validate_answers
from tastekit.streaming.tables import BATCH_COLUMN, read_batches, write_batch

MOVIE_RATING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("n_lines", T.LongType()),
    T.StructField("n_valid", T.LongType()), T.StructField("n_invalid", T.LongType()),
    T.StructField("first_received", T.TimestampType()),
    T.StructField("last_received", T.TimestampType()),
])
PRODUCT_DELTA_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])
CUSTOMER_DELTA_SCHEMA = T.StructType([T.StructField("customer", T.StringType())])
PURCHASE_REJECT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
ANSWER_DELTA_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("isbn", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("value", T.IntegerType()),
    T.StructField("answered_at", T.TimestampType()), T.StructField("answer_id", T.LongType()),
])
PREDICTION_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("prediction", T.DoubleType()),
])


def _start(stream: DataFrame, handle, checkpoint: str, name: str | None,
           available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@contextmanager
def _parsed_once(parsed: Parsed) -> Iterator[Parsed]:
    """Keep the parsed rows of a micro-batch while they feed more than one output, so that each line is parsed once."""
    kept = parsed.tagged.persist()
    try:
        yield parsed
    finally:
        kept.unpersist()


# ---------------------------------------------------------------- movie feed

def start_movie_ratings_load(lines: DataFrame, ratings_path: str, quarantine_path: str,
                             checkpoint: str, name: str | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Append typed ratings and quarantined lines as ``movie_rating_lines`` rows arrive.

    Nothing is dropped for lateness: a rating is loaded whenever its line
    arrives, whatever its ``ts``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        with _parsed_once(parse_movie_lines(batch)) as parsed:
            write_batch(parsed.valid, ratings_path, batch_id)
            write_batch(parsed.rejected, quarantine_path, batch_id)

    return _start(lines, handle, checkpoint, name, available_now)


def loaded_movie_ratings(spark: SparkSession, ratings_path: str) -> DataFrame:
    """The typed ratings appended so far."""
    return read_batches(spark, ratings_path, MOVIE_RATING_SCHEMA).drop(BATCH_COLUMN)


def quarantined_movie_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected feed lines appended so far, with the reason."""
    return read_batches(spark, quarantine_path, REJECT_SCHEMA).drop(BATCH_COLUMN)


def current_ratings_table(spark: SparkSession, path: str) -> MergedTable:
    """The table of current ratings at ``path``: per (user, item) the greatest ts, ties to the greatest line_id."""
    return MergedTable(spark, path, CURRENT_RATING_SCHEMA, merge_latest_ratings)


def start_movie_ratings_merge(lines: DataFrame, current_path: str, quarantine_path: str,
                              checkpoint: str, name: str | None = None,
                              available_now: bool = False, fold_every: int | None = 50) -> StreamingQuery:
    """Upsert each micro-batch into the current-ratings table, one rating per (user, item).

    A batch writes its own winners per (user, item). The merge rule does not
    depend on arrival order, so a line arriving a year after its ``ts`` still
    merges and never overwrites a newer rating, and no lateness bound or
    state store is needed. After every ``fold_every`` batches the table is
    folded into one base, so reads stay fast however long the stream runs.
    Each start writes to folders of its own, so no restart or new stream
    touches what others have written.
    """
    run = uuid.uuid4().hex

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = current_ratings_table(batch.sparkSession, current_path)
        with _parsed_once(parse_movie_lines(batch)) as parsed:
            table.write(merge_latest_ratings(parsed.valid), run, batch_id)
            write_batch(parsed.rejected, quarantine_path, batch_id)
        if fold_every and table.n_changes() >= fold_every:
            table.fold()

    return _start(lines, handle, checkpoint, name, available_now)


def current_movie_ratings(spark: SparkSession, current_path: str) -> DataFrame:
    """The current rating per (user_id, item_id): greatest ts, ties to greatest line_id."""
    return current_ratings_table(spark, current_path).read()


def start_movie_load_audit(lines: DataFrame, audit_path: str, checkpoint: str,
                           name: str | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Keep per-file counts of received, loaded and rejected lines.

    A stateful streaming aggregation by ``file_name`` in update mode: the
    state store keeps one row per file across batches and restarts, so a
    file that receives lines after later files have started is simply
    updated again; no file is ever closed. Each batch writes the files it
    changed, and the row from the latest batch is a file's current count.
    """
    counts = movie_load_audit(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*AUDIT_SCHEMA.fieldNames()), audit_path, batch_id)

    return _start(counts, handle, checkpoint, name, available_now, output_mode="update")


def current_movie_load_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """Per file, the counts written by the latest batch that touched it."""
    rows = read_batches(spark, audit_path, AUDIT_SCHEMA)
    latest = rows.groupBy("file_name").agg(
        F.max_by(F.struct(*AUDIT_SCHEMA.fieldNames()[1:]), BATCH_COLUMN).alias("_c")
    )
    return latest.select("file_name", "_c.*")


# ----------------------------------------------------------------- purchases

def start_purchase_statistics(lines: DataFrame, state_path: str, quarantine_path: str,
                              checkpoint: str, name: str | None = None,
                              available_now: bool = False) -> StreamingQuery:
    """Keep the purchase statistics current as ``purchase_lines`` rows arrive.

    Each batch writes its partial aggregates: per product the row count and
    revenue, and the batch's distinct customers. Partial counts and sums add
    up across batches and distinct sets union, so the statistics stay exact;
    invalid lines go to quarantine and are not counted.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        with _parsed_once(parse_purchase_lines(batch)) as parsed:
            valid = parsed.valid
            per_product = valid.groupBy("product").agg(
                F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(38,2)").alias("revenue")
            )
            write_batch(per_product, f"{state_path}/products", batch_id)
            write_batch(valid.select("customer").distinct(), f"{state_path}/customers", batch_id)
            write_batch(parsed.rejected, quarantine_path, batch_id)

    return _start(lines, handle, checkpoint, name, available_now)


def current_purchase_statistics(spark: SparkSession, state_path: str) -> DataFrame:
    """``n_orders, n_customers, revenue, top_product, top_count`` over every batch so far."""
    products = read_batches(spark, f"{state_path}/products", PRODUCT_DELTA_SCHEMA)
    customers = read_batches(spark, f"{state_path}/customers", CUSTOMER_DELTA_SCHEMA)
    return purchase_ops.summary_from_parts(
        products.groupBy("product").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")),
        customers.agg(F.count_distinct("customer").alias("c")),
    )


# ------------------------------------------------------------- questionnaire

def start_personal_ratings_upsert(answers: DataFrame, table_path: str, checkpoint: str,
                                  name: str | None = None, available_now: bool = False,
                                  fold_every: int | None = 50) -> StreamingQuery:
    """Merge arriving questionnaire answers into the personal ratings table.

    A batch writes, per (user_id, isbn), its latest valid answer: a rating
    or a 'not read' tombstone. Reading keeps the latest of those over all
    batches, so a newer rating inserts or replaces, a newer 'not read'
    deletes, and older, repeated or invalid answers change nothing,
    whatever the arrival order.
    """
    run = uuid.uuid4().hex

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = _answers_table(batch.sparkSession, table_path)
        table.write(survey_ops.latest_valid_answers(validate_answers(batch)), run, batch_id)
        if fold_every and table.n_changes() >= fold_every:
            table.fold()

    return _start(answers, handle, checkpoint, name, available_now)


def _answers_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, ANSWER_DELTA_SCHEMA, survey_ops.latest_valid_answers)


def current_personal_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """``(user_id, isbn, rating, ts)`` where the latest valid answer is a rating."""
    return survey_ops.ratings_from_latest(_answers_table(spark, table_path).read())


# ------------------------------------------------------------------ messages

def fit_and_save_spam_model(messages: DataFrame, model_path: str) -> PipelineModel:
    """Fit the spam classifier on labelled messages and save it before any scoring starts."""
    model = text.fit_spam_classifier(messages)
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def start_message_classification(lines: DataFrame, model_path: str, predictions_path: str,
                                 checkpoint: str, name: str | None = None,
                                 available_now: bool = False) -> StreamingQuery:
    """Label arriving ``message_lines`` rows with the saved spam classifier.

    The model is read once from ``model_path``; each batch appends
    ``(doc_id, prediction)`` rows. A replayed batch overwrites its own
    folder, so no message is scored twice across restarts.
    """
    model = PipelineModel.load(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = text.classify(model, label_messages(batch))
        write_batch(scored.select("doc_id", F.col("prediction").cast("double")),
                    predictions_path, batch_id)

    return _start(lines, handle, checkpoint, name, available_now)


def streamed_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """The predictions appended so far."""
    return read_batches(spark, predictions_path, PREDICTION_SCHEMA).drop(BATCH_COLUMN)
