"""Rating tables: profiles, reproducible splits, baselines and per-reader rankings.

Splits are decided by a column expression of each row (its time stamp, or an
MD5 draw of its key), never by position or partitioning, so the same rows land
in the same split on any cluster and on every rerun.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekit.functions import md5_u32, ten_way_bucket
from tastekit.runtime import materialize

SPLITS = ("train", "validation", "test")


def rating_profile(ratings: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_ratings``, ``n_users`` (distinct user_id), ``n_books`` (distinct isbn).

    Exact distinct counts plan as one ``Expand`` plus two-level aggregate; with
    ``approx`` they are HyperLogLog++ sketches merged map-side, which ship a
    few kilobytes per task instead of every distinct key.
    """
    if approx:
        users = F.approx_count_distinct("user_id", rsd)
        books = F.approx_count_distinct("isbn", rsd)
    else:
        users = F.count_distinct("user_id")
        books = F.count_distinct("isbn")
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        users.cast("bigint").alias("n_users"),
        books.cast("bigint").alias("n_books"),
    )


def split_of_bucket(bucket, cuts: tuple[int, int] = (6, 8)):
    """'train' below ``cuts[0]``, 'validation' below ``cuts[1]``, else 'test'."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return (
        F.when(b < cuts[0], F.lit("train"))
        .when(b < cuts[1], F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def assign_buckets(ratings: DataFrame, seed: int = 42, cuts: tuple[int, int] = (6, 8)) -> DataFrame:
    """Add ``bucket`` 0-9 and ``split``.

    The bucket is ``ts`` modulo 10 (non-negative) when ``ts`` is present, and
    otherwise the MD5 draw of ``seed:user_id:isbn`` modulo 10, so equal rows
    always share a bucket and the three splits are disjoint and complete.
    """
    return ratings.withColumn("bucket", ten_way_bucket("ts", "user_id", "isbn", seed=seed)).withColumn(
        "split", split_of_bucket("bucket", cuts)
    )


def split_sizes(bucketed: DataFrame, personal: DataFrame | None = None) -> DataFrame:
    """Rows per split, with ``personal`` ratings counted in 'train'. Every split has a row."""
    counts = bucketed.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    if personal is not None:
        extra = personal.agg(F.count(F.lit(1)).alias("n")).select(F.lit("train").alias("split"), "n")
        counts = counts.unionByName(extra)
    spark = bucketed.sparkSession
    all_splits = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    totals = counts.groupBy("split").agg(F.sum("n").alias("n"))
    return all_splits.join(totals, "split", "left").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def mean_baseline(bucketed: DataFrame) -> DataFrame:
    """Mean rating of train plus validation, and the RMSE of predicting it on test.

    Both aggregates run over the same scan: the history mean is folded into a
    scalar subquery, so no value passes through the driver.
    """
    history = bucketed.where(F.col("split").isin("train", "validation"))
    test = bucketed.where(F.col("split") == "test")
    stats = history.agg(F.count(F.lit(1)).alias("n_history"), F.avg("rating").alias("mean_rating"))
    mean = stats.select("mean_rating").scalar()
    errs = test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("baseline_rmse"),
    )
    return errs.select(
        stats.select("n_history").scalar().alias("n_history"), "n_test",
        mean.alias("mean_rating"), "baseline_rmse",
    )


def cold_start_coverage(bucketed: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Per held-out split: rows, rows with an unseen user, an unseen book, and scorable rows.

    The known users and books are the distinct keys of ``train`` (default:
    the 'train' rows of ``bucketed``). Each key set is written before it is
    joined: both sides of the join then come straight from a shuffle, and
    Spark can split the rows of a very active user.
    """
    if train is None:
        train = bucketed.where(F.col("split") == "train")
    users = materialize(train.select("user_id").distinct(), "known-users").withColumn("_known_user", F.lit(True))
    books = materialize(train.select("isbn").distinct(), "known-books").withColumn("_known_book", F.lit(True))
    held = bucketed.where(F.col("split").isin("validation", "test")).select("split", "user_id", "isbn")
    flagged = held.join(users, "user_id", "left").join(books, "isbn", "left")
    known_user = F.col("_known_user").isNotNull()
    known_book = F.col("_known_book").isNotNull()
    spark = bucketed.sparkSession
    splits = spark.createDataFrame([("validation",), ("test",)], "split string")
    counts = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~known_user).alias("n_unknown_user"),
        F.count_if(~known_book).alias("n_unknown_book"),
        F.count_if(known_user & known_book).alias("n_scorable"),
    )
    return splits.join(counts, "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                   for c in ("n_rows", "n_unknown_user", "n_unknown_book", "n_scorable")]
    )


def top_rated_per_reader(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best distinct books: ``(user_id, rank, isbn, rating)``.

    A pair's rating is the highest the user gave that isbn; only positive
    ratings count. Ranking is by rating descending, then isbn ascending. The
    filter on ``rank <= k`` lets Spark insert a partial per-user limit before
    the shuffle, so a reader with millions of ratings ships at most ``k`` rows
    per map task.
    """
    pairs = (
        ratings.where(F.col("rating") > 0)
        .groupBy("user_id", "isbn")
        .agg(F.max("rating").alias("rating"))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("isbn"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "isbn", "rating")
    )


def holdout_split(ratings: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                  keys: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """Add ``split`` ('train' or 'test') from the MD5 draw of ``seed:key1:key2``.

    All rows of one key fall on the same side, and the split does not depend
    on partitioning or order.
    """
    cut = math.ceil(train_fraction * 2**32)
    draw = md5_u32(*keys, seed=seed)
    return ratings.withColumn("split", F.when(draw < F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


def random_split_sizes(rows: DataFrame, id_col: str, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Send each row to 'train' with probability ``train_fraction`` and count both sides.

    The draw is a seeded 64-bit hash of the row's unique id, so it is
    independent across rows and identical on every run, whatever the
    partitioning.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(scale))
    side = F.when(draw < F.lit(int(train_fraction * scale)), F.lit("train")).otherwise(F.lit("test"))
    spark = rows.sparkSession
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    counts = rows.select(side.alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return splits.join(counts, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def pick_ids(ratings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct user and item ids: ``(kind, rank, id)``.

    Each side is a distinct plus a global top-``n``, so every map task keeps
    only ``n`` candidates.
    """
    def smallest(col: str, kind: str) -> DataFrame:
        top = ratings.select(F.col(col).alias("id")).distinct().orderBy("id").limit(n)
        w = Window.orderBy("id")
        return top.select(F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"), "id")

    return smallest("user_id", "user").unionByName(smallest("item_id", "item"))


def score_histogram(ratings: DataFrame, user: str = "user_id", rating: str = "rating") -> DataFrame:
    """Per user and rounded score: how many ratings, and how the user spreads over scores.

    Returns ``user_id, score, n_ratings, user_ratings, user_scores, share,
    one_score_user``. ``score`` is the rating rounded half away from zero to a
    whole number (kept as a double, so no value overflows). ``one_score_user``
    marks users with two or more ratings that all round to the same score.

    The first aggregate combines map-side, so each task ships at most one row
    per (user, score) whatever the size of a user; the per-user totals then
    work on those few rows.
    """
    counts = ratings.where(F.col(rating).isNotNull()).groupBy(
        F.col(user).alias("user_id"), F.round(rating, 0).alias("score")
    ).agg(F.count(F.lit(1)).alias("n_ratings"))
    per_user = Window.partitionBy("user_id")
    total = F.sum("n_ratings").over(per_user)
    distinct_scores = F.count(F.lit(1)).over(per_user)
    return counts.select(
        "user_id", "score", "n_ratings",
        total.alias("user_ratings"),
        distinct_scores.alias("user_scores"),
    ).select(
        "*",
        (F.col("n_ratings") / F.col("user_ratings")).alias("share"),
        ((F.col("user_scores") == 1) & (F.col("user_ratings") >= 2)).alias("one_score_user"),
    )
