"""Streams run to completion equal their batch forms and survive restarts.

Messages and uploads below are made up for the tests.
"""

import base64
import datetime as dt
import os

from tickerflow.operators import quotes as q
from tickerflow.sources import streams
from tickerflow.sources.versioned import VersionedTable
from tickerflow.streaming import arrivals, topic
from tickerflow.streaming.runner import drain

MSG_SCHEMA = streams.QUOTE_MESSAGE_SCHEMA


def payload(ticker, price, time):
    return base64.b64encode(f'{{"ticker":"{ticker}","price":{price},"time":"{time}"}}'.encode()).decode()


def drop_messages(spark, folder, rows):
    spark.createDataFrame(rows, MSG_SCHEMA).write.mode("append").parquet(folder)


def test_ingest_restart_adds_no_duplicates(spark, scratch):
    src, out = f"{scratch}/topic", f"{scratch}/out"
    t = dt.datetime(2024, 1, 2, 3, 0)
    first = [(1, t, "A", payload("A", 10, "2024-01-02 10:00:00")), (2, t, "B", "not base64!"),
             (3, t, "C", payload("C", 30, "2024-01-02 10:00:01"))]
    drop_messages(spark, src, first)

    def run():
        stream = streams.parquet_stream(spark, src, MSG_SCHEMA)
        drain(topic.ingest_quotes(stream, f"{out}/quotes", f"{out}/rejects", f"{out}/_ck"))
        return sorted(r.message_id for r in spark.read.parquet(f"{out}/quotes").collect())

    assert run() == [1, 3]
    # a redelivery of message 1 and a new message arrive; a restart picks up only those
    drop_messages(spark, src, [(1, t, "A", payload("A", 10, "2024-01-02 10:00:00")),
                               (4, t + dt.timedelta(minutes=1), "D", payload("D", 40, "2024-01-02 10:00:02"))])
    assert run() == [1, 3, 4]
    assert run() == [1, 3, 4]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.message_id, r.reason, r.data) for r in rejects] == [(2, "bad_base64", "not base64!")]


def test_late_messages_are_stored_once(spark, scratch):
    src, out = f"{scratch}/topic", f"{scratch}/out"
    new, old = dt.datetime(2024, 1, 20, 3, 0), dt.datetime(2024, 1, 10, 3, 0)
    watch = spark.createDataFrame([("A", 100)], "ticker STRING, expected_price BIGINT")
    late = (2, old, "A", payload("A", 20, "2024-01-10 10:00:00"))
    bad = (3, old, "A", "no base64!")

    def run(checkpoint="_ck"):
        stream = streams.parquet_stream(spark, src, MSG_SCHEMA)
        drain(topic.ingest_quotes(stream, f"{out}/quotes", f"{out}/rejects", f"{out}/{checkpoint}"))
        drain(topic.stream_alerts(stream, watch, f"{out}/alerts", f"{out}/{checkpoint}-alerts"))
        return [sorted(r.message_id for r in spark.read.schema("message_id BIGINT").parquet(f"{out}/{t}").collect()) for t in ("quotes", "rejects", "alerts")]

    drop_messages(spark, src, [(1, new, "A", payload("A", 10, "2024-01-20 10:00:00"))])
    run()
    drop_messages(spark, src, [late, bad])  # first deliveries, ten days late
    assert run() == [[1, 2], [3], [1, 2]]
    drop_messages(spark, src, [late, bad, late])  # copies, later still
    assert run() == [[1, 2], [3], [1, 2]]
    # a new checkpoint reads everything again: nothing is lost, and nothing doubles
    assert run("_ck2") == [[1, 2], [3], [1, 2]]


def test_alert_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    watch = spark.read.parquet(f"{root}/watchlist.parquet")
    outbox = f"{scratch}/outbox"
    drain(topic.stream_alerts(streams.topic_stream(spark, root), watch, outbox, f"{scratch}/_ck"))
    drain(topic.stream_alerts(streams.topic_stream(spark, root), watch, outbox, f"{scratch}/_ck"))
    columns = [*q.QUOTE_COLUMNS, "expected_price", "pct_drop", "message"]
    streamed = sorted(tuple(r) for r in spark.read.parquet(outbox).select(*columns).collect())
    good = q.good_quotes(spark.read.parquet(f"{root}/quote_messages.parquet"))
    batch = q.alerts(q.with_expected(good, watch)).select(*q.QUOTE_COLUMNS, "expected_price", "pct_drop", "message")
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert len(streamed) > 0


def test_latest_quote_upsert_over_batches(spark, scratch):
    src, table = f"{scratch}/topic", f"{scratch}/latest"
    t = dt.datetime(2024, 1, 2, 3, 0)
    drop_messages(spark, src, [(1, t, "A", payload("A", 10, "2024-01-02 10:00:00"))])
    ck = f"{scratch}/_ck"
    drain(topic.upsert_latest(streams.parquet_stream(spark, src, MSG_SCHEMA), table, ck))
    # a late message with an older quote time must not replace the newer quote
    drop_messages(spark, src, [(2, t, "A", payload("A", 5, "2024-01-02 09:00:00")),
                               (3, t, "B", payload("B", 7, "2024-01-02 09:00:00"))])
    drain(topic.upsert_latest(streams.parquet_stream(spark, src, MSG_SCHEMA), table, ck))
    got = {r.ticker: (r.price, r.message_id) for r in VersionedTable(table).read(spark, topic.LATEST_SCHEMA).collect()}
    assert got == {"A": (10, 1), "B": (7, 3)}
    # a new checkpoint counts its batches from 0 again, and they still count
    drop_messages(spark, src, [(4, t, "B", payload("B", 8, "2024-01-02 09:30:00"))])
    drain(topic.upsert_latest(streams.parquet_stream(spark, src, MSG_SCHEMA), table, f"{scratch}/_ck2"))
    got = {r.ticker: r.price for r in VersionedTable(table).read(spark, topic.LATEST_SCHEMA).collect()}
    assert got == {"A": 10, "B": 8}


def test_replace_screen_keeps_the_latest_good_file(spark, scratch):
    src = f"{scratch}/uploads"
    header = "ticker,close,date,ma5"

    def upload(file_id, minute, content):
        spark.createDataFrame([(file_id, "screen-results", "data/stable_screen.csv",
                                dt.datetime(2024, 1, 1, 10, minute), content)],
                              streams.LANDED_FILE_SCHEMA).write.mode("append").parquet(src)

    def run():
        stream = streams.parquet_stream(spark, src, streams.LANDED_FILE_SCHEMA, max_files=1)
        drain(arrivals.replace_screen(stream, f"{scratch}/screen", f"{scratch}/q", f"{scratch}/_ck"))
        return VersionedTable(f"{scratch}/screen").read(spark, arrivals.SCREEN_TABLE_SCHEMA)

    upload(1, 0, f"{header}\nAAA,1,2023-01-02,1.5")
    upload(2, 5, f"{header}\nBBB,2,2023-01-02,2.5\n" + "bad\n" * 101)
    assert [(r.ticker, r.file_id) for r in run().collect()] == [("AAA", 1)]
    upload(3, 9, f"{header}\nCCC,3,2023-01-02,3.5")
    assert [(r.ticker, r.file_id) for r in run().collect()] == [("CCC", 3)]
    upload(4, 1, f"{header}\nOLD,4,2023-01-02,4.5")
    assert [(r.ticker, r.file_id) for r in run().collect()] == [("CCC", 3)]


def test_a_screen_file_without_rows_still_wins_over_older_ones(spark, scratch):
    src, table, t = f"{scratch}/uploads", f"{scratch}/screen", dt.datetime(2024, 1, 2)
    head = "ticker,close,date,ma5\n"

    def upload(file_id, hours, content, budget=100):
        row = (file_id, "screen-results", "data/stable_screen.csv", t + dt.timedelta(hours=hours), head + content)
        spark.createDataFrame([row], streams.LANDED_FILE_SCHEMA).write.mode("append").parquet(src)
        uploads = streams.parquet_stream(spark, src, streams.LANDED_FILE_SCHEMA)
        drain(arrivals.replace_screen(uploads, table, f"{scratch}/bad", f"{scratch}/_ck", budget))
        return [r.ticker for r in VersionedTable(table).read(spark, arrivals.SCREEN_TABLE_SCHEMA).collect()]

    assert upload(1, 5, "") == []
    assert upload(2, 3, "OLD,1,2024-01-01,1.0\n") == []
    assert upload(3, 6, "BAD,1,2024-01-01,1.0\nbroken\n", budget=0) == []
    assert upload(4, 7, "NEW,1,2024-01-01,1.0\n") == ["NEW"]


def test_append_bar_files_quarantines_over_budget(spark, scratch):
    src = f"{scratch}/uploads"
    header = "time,open,high,low,close,volume,ticker"
    good = "2024-03-04,1,1,1,1,1,A"
    rows = [(1, "market-landing", "daily_data/bars_2024-03-04.csv", dt.datetime(2024, 3, 4, 10), f"{header}\n{good}"),
            (2, "market-landing", "daily_data/bars_2024-03-05.csv", dt.datetime(2024, 3, 5, 10),
             f"{header}\n{good}\n" + "N/A\n" * 51)]
    spark.createDataFrame(rows, streams.LANDED_FILE_SCHEMA).write.parquet(src)
    stream = streams.parquet_stream(spark, src, streams.LANDED_FILE_SCHEMA, max_files=1)
    drain(arrivals.append_bar_files(stream, f"{scratch}/bars", f"{scratch}/quarantine", f"{scratch}/_ck"))
    assert [(r.ticker, r.file_id) for r in spark.read.parquet(f"{scratch}/bars").collect()] == [("A", 1)]
    assert [(r.file_id, r.bad) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [(2, 51)]
    assert os.path.isdir(f"{scratch}/_ck")


def test_snapshots_merge_day_by_day_and_survive_restarts(spark, scratch):
    from tickerflow.sources.versioned import DateVersionedTable

    src, table, ck = f"{scratch}/topic", f"{scratch}/snapshots", f"{scratch}/_ck"
    t = dt.datetime(2024, 1, 2, 3, 0)
    first = [(1, t, "A", payload("A", 10, "2024-01-02 10:05:00")),
             (2, t, "A", payload("A", 11, "2024-01-03 11:00:00")),
             (3, t, "B", payload("B", 20, "2024-01-02 10:00:00")),
             (4, t, "B", payload("B", 21, "2024-01-06 10:00:00"))]  # a Saturday: outside the session
    drop_messages(spark, src, first)

    def run():
        drain(topic.upsert_snapshots(streams.parquet_stream(spark, src, MSG_SCHEMA), table, ck))
        rows = DateVersionedTable(table).read(spark, topic.SNAPSHOT_SCHEMA).collect()
        return sorted((r.ticker, r.hour_start, r.time, r.price) for r in rows)

    h = dt.datetime
    assert run() == [("A", h(2024, 1, 2, 10), h(2024, 1, 2, 10, 5), 10), ("A", h(2024, 1, 3, 11), h(2024, 1, 3, 11), 11),
                     ("B", h(2024, 1, 2, 10), h(2024, 1, 2, 10), 20)]
    # a late, earlier quote for 2 January replaces that hour's snapshot; 3 January is not rewritten
    drop_messages(spark, src, [(5, t, "A", payload("A", 9, "2024-01-02 10:01:00")),
                               (1, t, "A", payload("A", 10, "2024-01-02 10:05:00"))])
    expected = [("A", h(2024, 1, 2, 10), h(2024, 1, 2, 10, 1), 9), ("A", h(2024, 1, 3, 11), h(2024, 1, 3, 11), 11),
                ("B", h(2024, 1, 2, 10), h(2024, 1, 2, 10), 20)]
    assert run() == expected
    assert run() == expected
    versions = dict(DateVersionedTable(table).current_parts(spark))
    assert versions[dt.date(2024, 1, 3)] < versions[dt.date(2024, 1, 2)]


def test_replay_after_a_missing_commit_keeps_its_messages(spark, scratch):
    src, out = f"{scratch}/topic", f"{scratch}/out 100%/a b"
    t = dt.datetime(2024, 1, 2, 3, 0)
    watch = spark.createDataFrame([("A", 100)], "ticker STRING, expected_price BIGINT")
    drop_messages(spark, src, [(1, t, "A", payload("A", 10, "2024-01-02 10:00:00")), (2, t, "A", "no base64!")])

    def run():
        stream = streams.parquet_stream(spark, src, MSG_SCHEMA)
        drain(topic.ingest_quotes(stream, f"{out}/quotes", f"{out}/rejects", f"{scratch}/_ck"))
        drain(topic.stream_alerts(stream, watch, f"{out}/alerts", f"{scratch}/_ck-alerts"))
        return [[r.message_id for r in spark.read.parquet(f"{out}/{name}").collect()] for name in ("quotes", "rejects", "alerts")]

    assert run() == [[1], [2], [1]]
    for checkpoint in ("_ck", "_ck-alerts"):  # as if the jobs had stopped just before their commit
        for name in ("0", ".0.crc"):
            os.remove(f"{scratch}/{checkpoint}/commits/{name}")
    assert run() == [[1], [2], [1]]


def test_lists_only_files_whose_rows_are_stored(spark, scratch):
    src, t = f"{scratch}/uploads", dt.datetime(2024, 1, 2)
    bars = '[{"time": "2024-01-02", "close": 5, "ticker": "A"}]'
    uploads = [(1, "market-landing", "output.json", t, bars), (2, "market-landing", "output.json", t, bars + "]} junk"),
               (3, "market-landing", "archive/output.json", t, bars), (4, "market-landing", "output.json", t, "[" + ",".join("7" * 51) + "]")]
    spark.createDataFrame(uploads, streams.LANDED_FILE_SCHEMA).write.parquet(src)
    stream = streams.parquet_stream(spark, src, streams.LANDED_FILE_SCHEMA)
    tables = {name: f"{scratch}/{name}" for name in ("table", "quarantine", "checkpoint", "loaded")}
    drain(arrivals.append_json_files(stream, **tables))
    found = {name: {r.file_id for r in spark.read.parquet(tables[name]).collect()} for name in ("table", "quarantine", "loaded")}
    assert found == {"table": {1}, "quarantine": {2, 4}, "loaded": {1}}
