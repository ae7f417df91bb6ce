"""Streaming jobs over small hand-built arrival files, with stops, restarts and late rows.

Every row below is made up for the test.
"""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from tastekit.sources.movies import merge_latest_ratings, movie_load_audit, parse_movie_lines
from tastekit.streaming import feeds

LINE_SCHEMA = "line_id bigint, file_name string, received_at timestamp, line string"
ANSWER_SCHEMA = "answer_id bigint, user_id bigint, isbn string, answer string, answered_at timestamp"
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, schema, start):
    stream = spark.readStream.schema(spark.createDataFrame([], schema).schema) \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    q = start(stream)
    q.awaitTermination()
    assert q.exception() is None


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    return rows(a) == rows(b.select(*a.columns))


def _movie_rows(start_id, lines, file_name):
    return [(start_id + i, file_name, T0 + timedelta(minutes=start_id + i), line)
            for i, line in enumerate(lines)]


def test_movie_feed_streams_survive_restarts_and_late_lines(spark, tmp_dir):
    root = os.path.join(tmp_dir, "movies")
    landing = f"{root}/landing"
    first = _movie_rows(0, ["1::10::4::500", "1::11::3::100", "bad line", "2::10::5::50"], "day1")
    second = _movie_rows(10, ["1::10::2::400", "1::11::1::100"], "day2")   # late: older or equal ts
    third = _movie_rows(20, ["1::10::9::900", "", "3::12::2.5::7"], "day1")  # day1 gets more lines later
    batches = [first, second, third]

    def start_merge(s):
        return feeds.start_movie_ratings_merge(s, f"{root}/current", f"{root}/quarantine",
                                               f"{root}/ck-merge", available_now=True)

    def start_load(s):
        return feeds.start_movie_ratings_load(s, f"{root}/ratings", f"{root}/quarantine-load",
                                              f"{root}/ck-load", available_now=True)

    def start_audit(s):
        return feeds.start_movie_load_audit(s, f"{root}/audit", f"{root}/ck-audit", available_now=True)

    for rows in batches:
        _land(spark, rows, LINE_SCHEMA, landing)
        for start in (start_merge, start_load, start_audit):
            _run(spark, landing, LINE_SCHEMA, start)
    # a restart with nothing new changes nothing
    _run(spark, landing, LINE_SCHEMA, start_load)

    everything = spark.createDataFrame([r for b in batches for r in b], LINE_SCHEMA)
    parsed = parse_movie_lines(everything)
    assert _same(feeds.current_movie_ratings(spark, f"{root}/current"), merge_latest_ratings(parsed.valid))
    assert _same(feeds.loaded_movie_ratings(spark, f"{root}/ratings"), parsed.valid)
    assert feeds.quarantined_movie_lines(spark, f"{root}/quarantine").count() == 2
    assert _same(feeds.current_movie_load_audit(spark, f"{root}/audit"), movie_load_audit(everything))

    current = {(r.user_id, r.item_id): r.rating for r in
               feeds.current_movie_ratings(spark, f"{root}/current").collect()}
    assert current == {(1, 10): 9.0, (1, 11): 1.0, (2, 10): 5.0, (3, 12): 2.5}

    before = feeds.current_movie_ratings(spark, f"{root}/current").collect()
    assert sorted(feeds.current_ratings_table(spark, f"{root}/current").fold().collect()) == sorted(before)


def test_purchase_statistics_stream_is_exact(spark, tmp_dir):
    root = os.path.join(tmp_dir, "purchases")
    landing = f"{root}/landing"
    lines = ["a,p1,1.00", "b,p2,2.50", "header,x,amount", "a,p2,-1.00", "c,p1,4", "A,p3,0.01"]
    schema = "line_id bigint, line string"
    numbered = list(enumerate(lines))
    for part in (numbered[:3], numbered[3:]):
        _land(spark, part, schema, landing)
        _run(spark, landing, schema, lambda s: feeds.start_purchase_statistics(
            s, f"{root}/state", f"{root}/quarantine", f"{root}/ck", available_now=True))
    r = feeds.current_purchase_statistics(spark, f"{root}/state").first()
    assert (r.n_orders, r.n_customers, str(r.revenue), r.top_product, r.top_count) == (5, 4, "6.51", "p1", 2)
    assert spark.read.parquet(f"{root}/quarantine").where(F.col("line_id") == 2).count() == 1


def test_each_streamed_line_is_parsed_once(spark, tmp_dir, monkeypatch):
    root, seen = os.path.join(tmp_dir, "parsed-once"), spark.sparkContext.accumulator(0)

    def counted(line):
        seen.add(1)
        return line

    count = F.udf(counted, "string").asNondeterministic()
    monkeypatch.setattr(feeds, "parse_movie_lines", lambda lines: parse_movie_lines(lines.withColumn("line", count("line"))))
    _land(spark, _movie_rows(0, ["1::10::4::500", "bad line", "1::10::5::600"], "day1"), LINE_SCHEMA, f"{root}/landing")
    _run(spark, f"{root}/landing", LINE_SCHEMA, lambda s: feeds.start_movie_ratings_merge(
        s, f"{root}/current", f"{root}/quarantine", f"{root}/checkpoint", available_now=True))
    assert [r["rating"] for r in feeds.current_movie_ratings(spark, f"{root}/current").collect()] == [5.0]
    assert feeds.quarantined_movie_lines(spark, f"{root}/quarantine").count() == 1
    assert seen.value == 3
