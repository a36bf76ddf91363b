"""Small hand-built inputs for boundaries, ties, nulls and malformed rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.hashing import bloom_position, java_string_hash
from eventide.operators import ads, changelog, orders, patterns, reconcile, text, visitors, windows
from eventide.plans import ads as ad_jobs
from eventide.plans import logins as login_jobs
from eventide.sources.access_log import drop_static_assets, parse_access_log
from eventide.sources.sensors import parse_sensor_messages


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


# ----------------------------------------------------------------- windows

def test_sliding_forms_agree_and_keep_the_count_law(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None]), rnd.randrange(0, 40_000)) for _ in range(3000)]
    data += [("a", None), ("a", 3600), ("a", 3600), (None, 0)]   # nulls, repeats, a window edge
    df = spark.createDataFrame(data, "k string, t bigint")
    size, slide = 3600, 300
    a = windows.sliding_count(df, "t", ["k"], size, slide, method="explode")
    b = windows.sliding_count(df, "t", ["k"], size, slide, method="running", block=7200)
    assert rows(a) == rows(b)
    n = sum(1 for _, t in data if t is not None)
    assert a.agg(F.sum("cnt")).first()[0] == n * size // slide


def test_running_form_without_keys_spans_blocks(spark):
    df = spark.createDataFrame([(t,) for t in range(0, 20_000, 7)], "t bigint")
    a = windows.sliding_count(df, "t", [], 600, 5, method="explode")
    b = windows.sliding_count(df, "t", [], 600, 5, method="running", block=1000)
    assert rows(a) == rows(b)


def test_event_on_window_end_belongs_to_next_window(spark):
    df = spark.createDataFrame([(3600,)], "t bigint")
    out = rows(windows.tumbling_count(df, "t", [], 3600))
    assert out == [(3600, 7200, 1)]


def test_sliding_rejects_size_not_multiple_of_slide(spark):
    df = spark.createDataFrame([(1,)], "t bigint")
    try:
        windows.sliding_count(df, "t", [], 100, 30)
    except ValueError:
        return
    raise AssertionError("expected ValueError")


# ----------------------------------------------------------------- ranking

def test_hot_items_ties_rank_smaller_item_first(spark):
    from eventide.plans.traffic import top_items
    data = [(1, 5, 1, "pv", 10), (1, 3, 1, "pv", 20), (1, 9, 1, "pv", 30), (1, 9, 1, "pv", 40),
            (1, 4, 1, "PV", 50), (1, 4, 1, "pv ", 60)]
    df = spark.createDataFrame(data, schemas.USER_BEHAVIOR)
    views = df.where(F.col("behavior") == "pv")
    top = top_items(views, n=3).where(F.col("window_end") == F.timestamp_seconds(F.lit(300)))
    assert [(r["rank"], r["item_id"], r["views"]) for r in top.orderBy("rank").collect()] == [
        (1, 9, 2), (2, 3, 1), (3, 5, 1)]


# -------------------------------------------------------------- access log

def test_access_log_parsing_and_asset_filter(spark):
    lines = [
        "1.2.3.4 - u1 04/03/2024:10:00:00 +0000 GET /a.css",
        "1.2.3.4 - - 04/03/2024:10:00:01 +0000 GET /a.js?v=1",
        "1.2.3.4 - - 04/03/2024:10:00:02 +0000 GET /B.CSS",
        "1.2.3.4 - - 04/03/2024:10:00:03 +0000 GET /c.js extra tokens",
        "1.2.3.4 -  - 04/03/2024:10:00:04 +0000 GET /shifted",     # doubled space
        "1.2.3.4 - - 31/02/2024:10:00:05 +0000 GET /impossible",
        "1.2.3.4 - - 2024-03-04T10:00:06 +0000 GET /layout",
        "truncated line",
        "",
        None,
    ]
    df = spark.createDataFrame([(x,) for x in lines], schemas.ACCESS_LOG)
    parsed, bad = parse_access_log(df)
    assert parsed.count() == 4
    assert bad.count() == 6
    kept = sorted(r.url for r in drop_static_assets(parsed).collect())
    assert kept == ["/B.CSS", "/a.js?v=1"]
    first = parsed.where(F.col("url") == "/a.css").first()
    assert first.user == "u1" and first.ts == dt.datetime(2024, 3, 4, 10, 0, 0)


# ------------------------------------------------------------------ hashes

def _java_hash(s: str, factor: int) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_java_string_hash_overflow_and_code_units(spark):
    words = ["sensor_1", "", "a much longer sensor identifier", "café", "\U0001F600x", None]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"), 10)).collect()]
    assert got[0] == -263751368
    assert got[:-1] == [_java_hash(w, 10) for w in words[:-1]]
    assert got[-1] is None


def test_bloom_position_fold_and_collision(spark):
    ids = [0, 7, 123456789, -42]
    df = spark.createDataFrame([(i,) for i in ids], "u bigint")
    got = [r[0] for r in df.select(bloom_position(F.col("u"))).collect()]

    def fold(v, bits=1 << 29):
        h = 0
        for ch in str(v):
            h = (h * 61 + ord(ch)) % bits
        return h
    assert got == [fold(v) for v in ids]
    # With a 64-bit filter some small id shares id 1's bit; both count once.
    other = next(v for v in range(2, 10_000) if fold(v, 64) == fold(1, 64))
    small = df.sparkSession.createDataFrame([(1, 0), (other, 0)], "u bigint, t bigint").select(
        bloom_position(F.col("u"), bits=64).alias("p"))
    assert small.distinct().count() == 1


def test_bloom_visitors_never_exceed_exact(spark):
    rnd = random.Random(3)
    data = [(rnd.randrange(1, 10**9), rnd.randrange(0, 7200)) for _ in range(2000)]
    df = spark.createDataFrame(data, "user_id bigint, ts_s bigint")
    exact = dict(visitors.visitors_per_window(df, "ts_s", "user_id", 3600).collect())
    bloom = dict(visitors.bloom_visitors_per_window(df, "ts_s", "user_id", 3600).collect())
    assert exact.keys() == bloom.keys()
    assert all(bloom[k] <= exact[k] for k in exact)


def test_approx_visitors_within_tolerance(spark):
    data = [(u, 10) for u in range(5000)] + [(u, 10) for u in range(100)]
    df = spark.createDataFrame(data, "user_id bigint, ts_s bigint")
    est = visitors.approx_visitors_per_window(df, "ts_s", "user_id", 3600).first()["visitors_estimate"]
    assert abs(est - 5000) <= 250


# ----------------------------------------------------------------- sensors

def test_sensor_parsing_rules(spark):
    values = ["sensor_1,1709510400,23.4", "sensor_2,-5,-3.5e1", " sensor_3,1,2.0", "sensor_4,1, 2.0",
              "sensor_5,1,NaN", "sensor_6,1,Infinity", "sensor_7,1,1e400", "sensor_8,1,2.0,extra",
              ",1,2.0", "sensor_9,,2.0", "sensor_10,1.5,2.0", "", None, "unknown_id,2,+.5"]
    data = [(0, i, None, None, None if v is None else v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, schemas.SENSOR_RECORDS)
    good, bad = parse_sensor_messages(df)
    assert sorted(r.id for r in good.collect()) == ["sensor_1", "sensor_2", "unknown_id"]
    assert good.count() + bad.count() == len(values)


# ------------------------------------------------------------------ logins

def _logins(spark, data):
    return spark.createDataFrame(data, schemas.LOGINS)


def test_burst_alerts_once_per_run_inclusive_limit(spark):
    data = [(1, "a", "fail", t) for t in (100, 102, 104, 106)]          # gaps of exactly 2: one run
    data += [(1, "a", "fail", 200), (1, "a", "success", 201), (1, "a", "fail", 203)]  # gap 3: none
    data += [(2, "b", "fail", 50), (2, "b", "fail", 50)]                 # repeated rows count
    out = rows(patterns.failure_bursts(_logins(spark, data)))
    assert out == [(1, 100, 2), (2, 50, 2)]


def test_consecutive_failures_strict_gap_and_reset(spark):
    data = [(1, "a", "fail", 10), (1, "a", "fail", 11), (1, "b", "fail", 12),   # two pairs
            (1, "a", "fail", 20), (1, "a", "fail", 22),                          # gap 2: none
            (1, "a", "fail", 30), (1, "a", "success", 30), (1, "a", "fail", 31),  # success resets
            (2, None, "fail", 5), (2, None, "fail", 5)]                          # copies pair
    df = _logins(spark, data)
    out = rows(patterns.consecutive_failures(df).select("user_id", "first_fail_ts", "second_fail_ts"))
    assert out == [(1, 10, 11), (1, 11, 12), (2, 5, 5)]
    pattern = rows(login_jobs.match_pattern(df).select("user_id", "first_ts", "ts_s"))
    assert pattern == out


# ------------------------------------------------------------------ orders

def _orders(spark, data):
    return spark.createDataFrame(data, schemas.ORDER_EVENTS)


def test_pay_status_boundaries(spark):
    data = [(1, "create", None, 0), (1, "pay", "t1", 899),        # success
            (2, "create", None, 0), (2, "pay", "t2", 900),        # exactly 900: timeout
            (3, "create", None, 5), (3, "pay", "t3", 5),          # same second: success
            (4, "pay", "t4", 0), (4, "create", None, 10),         # pay before create: timeout
            (5, "pay", "t5", 3),                                  # no create: no row
            (6, "create", None, 1), (6, "create", None, 1)]       # repeated create: one row
    out = rows(orders.pay_status(_orders(spark, data)))
    assert out == [(1, 0, "success", 899), (2, 0, "timeout", None), (3, 5, "success", 5),
                   (4, 10, "timeout", None), (6, 1, "timeout", None)]


def test_timeout_alert_counts_early_pay_and_inclusive_bound(spark):
    data = [(1, "create", None, 0), (1, "pay", "t", 900),         # inclusive: no alert
            (2, "create", None, 0), (2, "pay", "t", 901),         # alert
            (3, "pay", "t", 0), (3, "create", None, 5000),        # pay first: no alert
            (4, "pay", "t", 1)]                                   # only pays: no row
    out = rows(orders.timeout_alerts(_orders(spark, data)))
    assert out == [(2, 0, "order timeout")]


def test_reconcile_latest_rows_tolerance_and_both_unmatched(spark):
    ev = _orders(spark, [(1, "pay", "a", 100), (2, "pay", "a", 200), (3, "pay", "b", 100),
                         (4, "pay", "c", 100), (5, "pay", "", 100), (6, "pay", None, 100)])
    rc = spark.createDataFrame([("a", "card", 1100), ("a", "bank", 1100), ("b", "wallet", 1001),
                                ("d", "card", 5)], schemas.RECEIPTS)
    pays, rcs = reconcile.latest_payments(ev), reconcile.latest_receipts(rc)
    out = rows(reconcile.reconcile(pays, rcs))
    assert out == [("a", "matched", 2, 200, 1100, "bank"),
                   ("b", "unmatched_pay", 3, 100, None, None),
                   ("b", "unmatched_receipt", None, None, 1001, "wallet"),
                   ("c", "unmatched_pay", 4, 100, None, None),
                   ("d", "unmatched_receipt", None, None, 5, "card")]
    unbounded = rows(reconcile.reconcile(pays, rcs, None, None).where(F.col("status") == "matched"))
    assert [r[0] for r in unbounded] == ["a", "b"]


# --------------------------------------------------------------------- ads

def test_click_cap_restarts_at_utc_midnight_and_warns_once(spark):
    day = 86_400
    data = [(7, 1, "P", "C", day - 10 + i) for i in range(5)]        # 5 clicks before, 5 after midnight
    data += [(7, 1, "P", "C", day + i) for i in range(5)]
    df = spark.createDataFrame(data, schemas.AD_CLICKS)
    passed = ads.cap_clicks(df, max_clicks=2)
    assert passed.count() == 6
    warn = rows(ads.blacklist(df, max_clicks=2).select("day", "first_dropped_ts", "msg"))
    assert warn == [(dt.date(1970, 1, 1), day - 7, "Click over 2 times today."),
                    (dt.date(1970, 1, 2), day + 3, "Click over 2 times today.")]


def test_next_midnight_is_strictly_after(spark):
    df = spark.createDataFrame([(1, 1, None, None, 86_400), (1, 1, None, None, 86_399)], schemas.AD_CLICKS)
    out = sorted((r.ts_s, r.next_midnight) for r in ad_jobs.convert_times(df).collect())
    assert out == [(86_399, dt.datetime(1970, 1, 2)), (86_400, dt.datetime(1970, 1, 3))]


# -------------------------------------------------------------------- text

def test_tokens_drop_empties_and_keep_tabs(spark):
    df = spark.createDataFrame([(1, " a  b\tc "), (2, ""), (3, None)], schemas.TEXT_LINES)
    out = rows(text.tokenize(df))
    assert out == [(1, 1, "a"), (1, 2, "b\tc")]
    counts = dict(text.word_count(df, keep_empty=True).collect())
    assert counts == {"": 3, "a": 1, "b\tc": 1}


def test_running_word_count_blocks_agree(spark):
    lines = [(i, " ".join(random.Random(i).choice(["x", "y", "z"]) for _ in range(5))) for i in range(200)]
    df = spark.createDataFrame(lines, schemas.TEXT_LINES)
    a = rows(text.running_word_count(df, block_lines=7))
    b = rows(text.running_word_count(df, block_lines=1 << 20))
    assert a == b
    last = {}
    for _, _, w, total in a:
        last[w] = max(last.get(w, 0), total)
    assert last == dict(text.word_count(df).collect())


def test_upper_and_length_in_code_points(spark):
    from eventide.functions.scalar import char_length, upper_case
    df = spark.createDataFrame([("straße \U0001F600",), ("",)], "s string")
    out = df.select(upper_case(F.col("s")), char_length(F.col("s"))).collect()
    assert tuple(out[0]) == ("STRASSE \U0001F600", 8)
    assert tuple(out[1]) == ("", 0)


def test_retract_changes_replay_to_final_counts(spark):
    counts = spark.createDataFrame([("s1", 3), ("s2", 1)], "id string, n bigint")
    changes = changelog.retract_changes(counts, "id", chunk=2)
    assert rows(changes) == sorted([("s1", 1, True), ("s1", 1, False), ("s1", 2, True), ("s1", 2, False),
                                    ("s1", 3, True), ("s2", 1, True)], key=_key)
    assert rows(changelog.replay(changes, "id")) == [("s1", 3), ("s2", 1)]


def test_empty_input_gives_empty_results(spark):
    empty = spark.createDataFrame([], schemas.LOGINS)
    assert patterns.failure_bursts(empty).count() == 0
    assert patterns.consecutive_failures(empty).count() == 0
    clicks = spark.createDataFrame([], schemas.AD_CLICKS)
    assert windows.sliding_count(clicks, "ts_s", ["province"], 3600, 5).count() == 0


# ---------------------------------------------------------------- file I/O

def test_text_and_csv_round_trips(spark, tmp_path):
    from eventide.sources import sinks
    from eventide.sources.tables import read_lines
    log = tmp_path / "log.txt"
    log.write_text("first line\n\nthird  line\n", encoding="utf-8")
    assert [r.line for r in read_lines(spark, str(log)).collect()] == ["first line", "", "third  line"]
    df = spark.createDataFrame([("sensor_1", 23.4), ("sensor_2", -3.5), ("sensor_3", 20.0)],
                               "id string, temperature double")
    target = str(tmp_path / "csv")
    sinks.write_csv(df, target)
    sinks.write_csv(df, target)          # a rerun replaces the folder
    back = sinks.read_csv(spark, target, df.schema)
    assert rows(back) == rows(df)
