"""Message terms, hashed term-count vectors and the spam classifier.

Terms come from splitting on the single space character, so case,
punctuation and empty terms survive. Term counts are hashed into a fixed
number of buckets by ``pyspark.ml`` ``HashingTF`` (raw counts, no inverse
document weighting), and a binary L2 logistic regression without intercept
separates spam from ham. Tokenising is a ``SQLTransformer`` stage, so the
whole fitted pipeline can be saved and reused by a streaming job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 10000


def split_terms(text: Column | str) -> Column:
    """Split on each U+0020 space; adjacent spaces give empty terms, '' gives ['']."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(t, " ", -1)


def tokenize(messages: DataFrame) -> DataFrame:
    """``(doc_id, tokens, n_tokens)`` for each message."""
    return messages.select(
        "doc_id", split_terms("text").alias("tokens")
    ).withColumn("n_tokens", F.size("tokens").cast("int"))


def _tokenizer() -> SQLTransformer:
    return SQLTransformer(statement="SELECT *, split(text, ' ', -1) AS tokens FROM __THIS__")


def _hasher(num_features: int) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=False)


def hashed_term_counts(messages: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse raw term counts per message: ``size``, ``indices`` (ascending) and ``values``.

    The vector is built by ``HashingTF``, whose sparse form already holds the
    indices and values.
    """
    tokens = _tokenizer().transform(messages)
    hashed = _hasher(num_features).transform(tokens)
    vector = F.unwrap_udt("features")
    return hashed.select(
        "doc_id",
        F.lit(num_features).cast("int").alias("size"),
        F.size("tokens").cast("int").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).cast("int").alias("n_distinct"),
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
    )


def fit_spam_classifier(messages: DataFrame, max_iter: int = 100, reg: float = 0.01,
                        num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit tokenise, hash and L2 logistic regression (no intercept, no standardisation).

    The labelled training rows are cached while the optimiser makes its
    passes over them, and released afterwards.
    """
    train = messages.where(F.col("label").isNotNull()).select("doc_id", "text", "label").persist()
    try:
        lr = LogisticRegression(
            maxIter=max_iter, regParam=reg, elasticNetParam=0.0, fitIntercept=False,
            standardization=False, threshold=0.5, featuresCol="features", labelCol="label",
        )
        return Pipeline(stages=[_tokenizer(), _hasher(num_features), lr]).fit(train)
    finally:
        train.unpersist()


def classify(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add ``prediction`` (1.0 spam, 0.0 ham) and ``p_spam`` to each message."""
    out = model.transform(messages)
    return out.withColumn("p_spam", vector_to_array("probability")[1]).drop(
        "tokens", "features", "rawPrediction", "probability"
    )


def model_weights(model: PipelineModel, spark) -> DataFrame:
    """The fitted coefficients as ``(bucket, weight)`` rows, non-zero ones only.

    The coefficient vector is model-sized (one weight per hash bucket).
    """
    coef = model.stages[-1].coefficients.toArray()
    rows = [(int(i), float(w)) for i, w in enumerate(coef) if w != 0.0]
    return spark.createDataFrame(rows, "bucket int, weight double")
