"""Current ratings that are folded between batches, with interrupted and repeated writes. All rows are made up."""

import random

import pytest
from pyspark.sql import DataFrame

from tastekit.merged_table import MergedTable
from tastekit.plans import movies
from tastekit.sources.movies import CURRENT_RATING_SCHEMA, merge_latest_ratings
from tastekit.streaming import feeds


def table(spark, path):
    return MergedTable(spark, str(path), CURRENT_RATING_SCHEMA, merge_latest_ratings)


def rows(df):
    return sorted(map(tuple, df.collect()))


def made_up_ratings(n=120):
    draw = random.Random(4)
    return [(draw.randrange(5), draw.randrange(6), float(draw.randrange(10)), draw.randrange(8), i) for i in range(n)]


def newest(ratings):
    best = {}
    for r in sorted(ratings, key=lambda r: (r[3], r[4])):
        best[r[:2]] = r
    return sorted(best.values())


def test_folding_between_batches_changes_nothing(spark, tmp_path):
    given = made_up_ratings()
    current = table(spark, tmp_path / "t")
    assert rows(current.read()) == rows(current.fold()) == []
    for batch in range(6):
        current.write(spark.createDataFrame(given[batch * 20 : batch * 20 + 20], CURRENT_RATING_SCHEMA), "one", batch)
        before = rows(current.read())
        assert before == newest(given[: batch * 20 + 20])
        if batch % 2:
            assert rows(current.fold()) == rows(current.read()) == before
            assert current.n_changes() == 0
    number = current.published()
    assert rows(current.fold()) == newest(given)
    assert current.published() == number == 3


def test_a_new_run_keeps_the_batches_of_others(spark, tmp_path):
    given = made_up_ratings()
    for run in range(4):
        table(spark, tmp_path / "t").write(spark.createDataFrame(given[run * 30 : run * 30 + 30], CURRENT_RATING_SCHEMA))
    assert rows(table(spark, tmp_path / "t").read()) == newest(given)


def test_an_interrupted_fold_is_never_read(spark, tmp_path, monkeypatch):
    given = made_up_ratings()
    current = table(spark, tmp_path / "t")
    current.write(spark.createDataFrame(given[:60], CURRENT_RATING_SCHEMA))
    current.fold()
    current.write(spark.createDataFrame(given[60:], CURRENT_RATING_SCHEMA))

    def lost(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(MergedTable, "_compare", lost)
        with pytest.raises(KeyboardInterrupt):
            current.fold()
    assert current.published() == 1
    assert rows(current.read()) == newest(given)
    assert rows(current.fold()) == newest(given)
    assert current.published() == 3


def test_a_fold_fails_if_the_table_changes_meanwhile(spark, tmp_path, monkeypatch):
    given = made_up_ratings()
    current = table(spark, tmp_path / "t")
    current.write(spark.createDataFrame(given[:60], CURRENT_RATING_SCHEMA))
    compare = MergedTable._compare

    def late(self, written, merged):
        self.write(spark.createDataFrame(given[60:], CURRENT_RATING_SCHEMA))
        compare(self, written, self.read())

    with monkeypatch.context() as m:
        m.setattr(MergedTable, "_compare", late)
        with pytest.raises(RuntimeError, match="changed"):
            current.fold()
    assert rows(current.read()) == newest(given)


def lines(spark, path, ratings):
    feed = [(r[4], "day.dat", f"{r[0]}::{r[1]}::{r[2]}::{r[3]}") for r in ratings] + [(1000, "day.dat", "no rating")]
    df = spark.createDataFrame(feed, "line_id long, file_name string, line string").selectExpr("line_id", "file_name", "timestamp_seconds(line_id) received_at", "line")
    df.write.parquet(f"{path}/movie_rating_lines.parquet")
    return str(path)


def test_merging_a_feed_again_after_a_failed_write(spark, tmp_path, monkeypatch):
    given = made_up_ratings()
    first, second = lines(spark, tmp_path / "a", given[:60]), lines(spark, tmp_path / "b", given[60:])
    out = str(tmp_path / "out")
    monkeypatch.setattr(movies, "FOLD_AFTER", 3)
    movies.merge_movie_ratings(spark, first, out)
    write = MergedTable.write

    def breaks(self, ratings, *args):
        write(self, ratings.where("user_id < 2") if "user_id" in ratings.columns else ratings, *args)
        raise OSError("disk lost")

    with monkeypatch.context() as m:
        m.setattr(MergedTable, "write", breaks)
        with pytest.raises(OSError):
            movies.merge_movie_ratings(spark, second, out)
    for _ in range(3):
        assert rows(movies.merge_movie_ratings(spark, second, out)) == newest(given)
    assert MergedTable(spark, f"{out}/quarantine", movies.REJECT_SCHEMA, DataFrame.distinct).read().count() == 1


def test_a_stream_folds_its_table_and_a_new_stream_goes_on(spark, tmp_path):
    given = made_up_ratings()
    for part, since in (("a", 0), ("b", 40), ("c", 80)):
        landing = lines(spark, tmp_path / part, given[since : since + 40])
        stream = spark.readStream.schema(movies.LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/movie_rating_lines.parquet")
        # each stream has a checkpoint of its own, so its batches are numbered from 0 again
        query = feeds.start_movie_ratings_merge(
            stream, f"{tmp_path}/current", f"{tmp_path}/bad-{part}", f"{tmp_path}/checkpoint-{part}", available_now=True, fold_every=3
        )
        query.awaitTermination()
        assert query.exception() is None
    current = feeds.current_ratings_table(spark, f"{tmp_path}/current")
    assert current.published() > 0
    assert rows(current.read()) == newest(given)
