"""Alerts, quote decoding and encoding on hand-made messages.

The messages below are made up for the tests; some are deliberately corrupt.
"""

import base64
import datetime as dt
import random

import pytest
from hypothesis import given, settings, strategies as st

from tickerflow.operators import board, quotes as q

MSG_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, data STRING"
WATCH_SCHEMA = "ticker STRING, expected_price BIGINT"


def b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def messages(spark, payloads):
    t = dt.datetime(2024, 1, 2, 3, 0, 0)
    rows = [(i, t, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_alert_thresholds_and_rounding(spark):
    quotes = spark.createDataFrame(
        [(1, "SSI", 36000, dt.datetime(2024, 1, 2, 10)), (2, "SSI", 36001, dt.datetime(2024, 1, 2, 10)),
         (3, "SSI", 33750, dt.datetime(2024, 1, 2, 10)), (4, "VIX", 19800, dt.datetime(2024, 1, 2, 10)),
         (5, "NKG", 19300, dt.datetime(2024, 1, 2, 10)), (6, "SSI", None, dt.datetime(2024, 1, 2, 10)),
         (7, "XYZ", 1, dt.datetime(2024, 1, 2, 10))],
        "message_id BIGINT, ticker STRING, price BIGINT, time TIMESTAMP_NTZ")
    watch = spark.createDataFrame([("SSI", 40000), ("VIX", 20000), ("NKG", 19000)], WATCH_SCHEMA)
    got = {r.message_id: r.message for r in q.alerts(q.with_expected(quotes, watch)).collect()}
    assert got == {1: "SSI is now dropping 10.00%!", 3: "SSI is now dropping 15.62%!"}


def test_decode_reasons(spark):
    good = b64(b'{"ticker": "VIX", "price": 19800, "time": "2024-01-02 10:00:11"}')
    payloads = [
        good,
        "!!TE9INjY5MD#",                                                  # not base64
        "QUJD=",                                                          # not whole groups of four
        b64(b'{"ticker":"FVN","time":"\xff\xfe2024"}'),                   # bytes that are not UTF-8
        b64(b'{"ticker":"YKN","price":22450'),                            # truncated JSON
        b64(b'[{"ticker":"A","price":1,"time":"2024-01-02 10:00:00"}]'),  # array, not an object
        b64(b'{"ticker":"A","price":1} trailing'),                        # extra text
        b64(b'{"ticker":"UCY","price":46050}'),                           # time missing
        b64(b'{"ticker":"ROC","price":null,"time":"2024-01-03 14:08:22"}'),
        b64(b'{"ticker":"ROC","price":"100","time":"2024-01-03 14:08:22"}'),
        b64(b'{"ticker":7,"price":100,"time":"2024-01-03 14:08:22"}'),
        b64(b'{"ticker":"A","price":100.5,"time":"2024-01-03 14:08:22"}'),
        b64(b'{"ticker":"A","price":100,"time":"2024-02-30 14:08:22"}'),
        b64(b'{"ticker":"A","price":100,"time":"2024-01-03T14:08:22"}'),
        b64(b'{"ticker":"kzf ","price":15450.0,"time":"2024-01-02 09:00:31","note":"x"}'),
    ]
    got = {r.message_id: (r.reason, r.ticker, r.price) for r in q.decode_report(messages(spark, payloads)).collect()}
    assert got[0] == (None, "VIX", 19800)
    assert [got[i][0] for i in range(1, 14)] == [
        "bad_base64", "bad_base64", "bad_utf8", "bad_json", "bad_json", "bad_json",
        "bad_fields", "bad_fields", "bad_fields", "bad_fields", "bad_fields", "bad_fields", "bad_fields"]
    assert got[14] == (None, "kzf ", 15450)


def test_redeliveries_count_once(spark):
    payload = b64(b'{"ticker":"A","price":1,"time":"2024-01-02 10:00:00"}')
    t = dt.datetime(2024, 1, 2, 3)
    df = spark.createDataFrame([(1, t, payload), (1, t, payload), (2, t, payload)], MSG_SCHEMA)
    assert q.good_quotes(df).count() == 2


def test_hourly_bars_and_snapshots(spark):
    rows = [(1, "A", 10, dt.datetime(2024, 1, 2, 10, 5)), (2, "A", 12, dt.datetime(2024, 1, 2, 10, 1)),
            (3, "A", 9, dt.datetime(2024, 1, 2, 10, 1)), (4, "A", 15, dt.datetime(2024, 1, 2, 10, 59)),
            (5, "A", 11, dt.datetime(2024, 1, 6, 10, 0)), (6, "A", 11, dt.datetime(2024, 1, 2, 9, 59)),
            (7, "A", 11, dt.datetime(2024, 1, 2, 16, 0))]
    quotes = spark.createDataFrame(rows, "message_id BIGINT, ticker STRING, price BIGINT, time TIMESTAMP_NTZ")
    snaps = {(r.hour_start, r.time, r.price) for r in q.hourly_snapshots(quotes).collect()}
    assert snaps == {(dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 2, 10, 1), 9)}
    bar = [r for r in q.hourly_bars(quotes).collect() if r.hour_start == dt.datetime(2024, 1, 2, 10)][0]
    assert (bar.open, bar.high, bar.low, bar.close, bar.quotes) == (12, 15, 9, 15, 4)


def test_board_stamp_and_encoding(spark):
    polled = dt.datetime(2024, 4, 1, 3, 0, 5, 236435)
    board_rows = spark.createDataFrame(
        [(1, polled, "VIX", 19800), (1, polled, "ĐỨC", None), (1, polled, "ZZZ", 5)],
        "poll_id BIGINT, polled_at TIMESTAMP, ticker STRING, price BIGINT")
    watch = spark.createDataFrame([("VIX", 20000), ("ĐỨC", 100)], WATCH_SCHEMA)
    got = {r.ticker: r.value for r in board.publish_values(board_rows, watch).collect()}
    assert got == {"VIX": '{"ticker":"VIX","price":19800,"time":"2024-04-01 10:00:05"}',
                   "ĐỨC": '{"ticker":"ĐỨC","price":null,"time":"2024-04-01 10:00:05"}'}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ABCXYZĐỨ019 ", min_size=1, max_size=6),
                          st.integers(min_value=0, max_value=10**12)), min_size=1, max_size=8))
def test_encode_then_decode_round_trips(spark, items):
    polled = dt.datetime(2024, 4, 1, 3, 0, 5)
    rows = [(i, polled, t, p) for i, (t, p) in enumerate(items)]
    board_rows = spark.createDataFrame(rows, "poll_id BIGINT, polled_at TIMESTAMP, ticker STRING, price BIGINT")
    watch = spark.createDataFrame(sorted({(t, 1) for t, _ in items}), WATCH_SCHEMA)
    values = board.publish_values(board_rows, watch).collect()
    payloads = [b64(r.value.encode()) for r in sorted(values, key=lambda r: r.poll_id)]
    decoded = q.decode_report(messages(spark, payloads)).orderBy("message_id").collect()
    assert [(r.ticker, r.price, r.time) for r in decoded] == [
        (t, p, dt.datetime(2024, 4, 1, 10, 0, 5)) for t, p in items]


@pytest.mark.parametrize("limit", [0, 600])
def test_late_quotes_lag(spark, limit):
    quotes = spark.createDataFrame(
        [(1, "A", 1, dt.datetime(2024, 1, 2, 10, 0, 0), dt.datetime(2024, 1, 2, 3, 10, 0, 999999))],
        "message_id BIGINT, ticker STRING, price BIGINT, time TIMESTAMP_NTZ, publish_time TIMESTAMP")
    got = q.late_quotes(quotes, limit).collect()
    assert [r.lag_seconds for r in got] == ([600] if limit == 0 else [])


def test_board_close_gaps(spark):
    board_schema = "poll_id BIGINT, polled_at TIMESTAMP, ticker STRING, price BIGINT"
    rows = [
        (1, dt.datetime(2024, 4, 1, 3, 0, 1), "VIX", 100),
        (2, dt.datetime(2024, 4, 1, 8, 0, 1), "VIX", 110),    # last priced poll of the local day
        (3, dt.datetime(2024, 4, 1, 8, 0, 2), "VIX", None),   # halted: skipped
        (4, dt.datetime(2024, 4, 1, 17, 30, 0), "VIX", 120),  # 00:30 local on 2024-04-02
        (5, dt.datetime(2024, 4, 1, 8, 0, 1), "ZZZ", 5),      # not watched
        (6, dt.datetime(2024, 4, 1, 8, 0, 1), "SSI", 50),
    ]
    board_rows = spark.createDataFrame(rows, board_schema)
    watch = spark.createDataFrame([("VIX", 100), ("SSI", 40)], WATCH_SCHEMA)
    closes = spark.createDataFrame(
        [("VIX", dt.date(2024, 4, 1), 100), ("SSI", dt.date(2024, 4, 1), 0), ("ZZZ", dt.date(2024, 4, 1), 5)],
        "ticker STRING, time DATE, close BIGINT")
    last = board.last_board_prices(board_rows, watch)
    got = {(r.ticker, r.day): (r.board_time, r.board_price, r.close, r.gap_pct)
           for r in board.board_close_gaps(last, closes).collect()}
    assert got == {
        ("VIX", dt.date(2024, 4, 1)): (dt.datetime(2024, 4, 1, 15, 0, 1), 110, 100, 10.0),
        ("VIX", dt.date(2024, 4, 2)): (dt.datetime(2024, 4, 2, 0, 30, 0), 120, None, None),
        ("SSI", dt.date(2024, 4, 1)): (dt.datetime(2024, 4, 1, 15, 0, 1), 50, 0, None),
    }


def test_board_vwap_weights_by_added_volume(spark):
    schema = "poll_id BIGINT, polled_at TIMESTAMP, ticker STRING, price BIGINT, total_volume BIGINT"
    at = dt.datetime
    rows = [
        (1, at(2024, 4, 1, 3, 0, 1), "VIX", 100, 10),
        (1, at(2024, 4, 1, 3, 0, 1), "VIX", 100, 10),     # a copy of poll 1
        (2, at(2024, 4, 1, 4, 0, 1), "VIX", 110, 40),     # 30 more at 110
        (3, at(2024, 4, 1, 5, 0, 1), "VIX", None, None),  # halted
        (4, at(2024, 4, 1, 6, 0, 1), "VIX", 90, 35),      # volume went down: adds nothing
        (5, at(2024, 4, 1, 18, 0, 0), "VIX", 50, 0),      # 01:00 local next day: nothing traded yet
        (6, at(2024, 4, 1, 3, 0, 1), "ZZZ", 5, 100),      # not watched
    ]
    board_rows = spark.createDataFrame(rows, schema)
    watch = spark.createDataFrame([("VIX", 100)], WATCH_SCHEMA)
    got = {(r.ticker, r.day): (r.polls, r.traded_volume, r.vwap) for r in board.board_vwap(board_rows, watch).collect()}
    assert got == {("VIX", dt.date(2024, 4, 1)): (3, 40, (100 * 10 + 110 * 30) / 40),
                   ("VIX", dt.date(2024, 4, 2)): (1, 0, None)}


def test_board_columns_keep_their_own_headers(spark):
    polls = spark.createDataFrame([(1, dt.datetime(2024, 4, 1, 3), "A", 5)], "poll_id BIGINT, polled_at TIMESTAMP, `Mã CP` STRING, `Giá` BIGINT")
    row = board.normalize_board(polls, ticker="Mã CP", price="Giá").first()
    assert (row.ticker, row.price, row.time) == ("A", 5, dt.datetime(2024, 4, 1, 10))


def test_episodes_match_a_plain_walk(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 2, 9)
    rows = []
    for i in range(3000):  # most quotes are of one ticker; hours without quotes and equal times occur
        ticker = rng.choice("AAAAAAB")
        low = rng.random() < (0.95 if (i // 200) % 2 else 0.3)
        rows.append((i, ticker, rng.randrange(50, 90) if low else 100, start + dt.timedelta(minutes=20 * rng.randrange(1500))))
    rows += [(5000, "C", 50, start), (5001, "D", 100, start), (5002, "E", None, start), (5003, "E", 50, start + dt.timedelta(days=9))]
    quotes = spark.createDataFrame(rows, "message_id BIGINT, ticker STRING, price BIGINT, time TIMESTAMP_NTZ")
    watch = spark.createDataFrame([(t, 100) for t in "ABCDE"], WATCH_SCHEMA)

    expected, low_before = [], {}
    for i, ticker, price, time in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        drop = None if price is None else (100 - price) / 100 * 100.0
        low = drop is not None and drop >= 10
        if low and low_before.get(ticker):
            episode = expected[-1]
            episode[3:6] = time, episode[4] + 1, max(episode[5], drop)
        elif low:
            expected.append([i, ticker, time, time, 1, drop, None])
        elif low_before.get(ticker):
            expected[-1][6] = time
        low_before[ticker] = low
    priced = q.with_expected(quotes, watch)
    got = sorted(tuple(r) for r in q.drop_episodes(priced).collect())
    assert got == sorted(map(tuple, expected)) and len(got) > 50
    assert sum(r[4] for r in got) == q.alerts(priced).count()
