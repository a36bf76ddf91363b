"""Event-time handlers for ``ordered_process``: one per stateful job.

Each receives a key's rows in event-time order once the watermark has
passed them, keeps a small JSON-able carry, and says when it needs to be
woken (a deadline in event time) and when its state can be dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType,
)

from eventide.streaming.keyed import OrderedHandler

SECONDS_PER_DAY = 86_400
EPOCH_DAY = dt.date(1970, 1, 1)


class ConsecutiveFailures(OrderedHandler):
    """A warning for each failure right after a failure less than ``within`` seconds earlier."""

    columns = ["user_id", "ts_s", "event_type", "ip"]
    order = ["ts_s", "event_type", "ip"]
    output = StructType([StructField("user_id", LongType()), StructField("first_fail_ts", LongType()),
                         StructField("second_fail_ts", LongType()), StructField("msg", StringType())])

    def __init__(self, within: int = 2, failure: str = "fail", msg: str = "login fail in 2 seconds."):
        self.within, self.failure, self.msg = within, failure, msg

    def release(self, key, rows, carry, until):
        if not len(rows):
            return None, carry
        kinds = list(rows["event_type"])
        times = [int(x) for x in rows["ts_s"]]
        prev_kind, prev_t = carry.get("kind"), carry.get("t")
        out = []
        for kind, t in zip(kinds, times):
            if kind == self.failure and prev_kind == self.failure and t - prev_t < self.within:
                out.append({"user_id": key[0], "first_fail_ts": prev_t, "second_fail_ts": t, "msg": self.msg})
            prev_kind, prev_t = kind, t
        return out or None, {"kind": prev_kind, "t": prev_t}

    def idle(self, carry, until):
        # A later row is at least ``until``; past the gap the last row cannot pair.
        return carry.get("t") is None or until - carry["t"] >= self.within


class FailureBursts(OrderedHandler):
    """An alert at second t with >= 2 failures in [t, t + limit] and none in [t - limit, t)."""

    columns = ["user_id", "ts_s"]
    order = ["ts_s"]
    output = StructType([StructField("user_id", LongType()), StructField("ts_s", LongType()),
                         StructField("failures", LongType())])

    def __init__(self, limit: int = 2):
        self.limit = limit

    def release(self, key, rows, carry, until):
        hist = {int(k): v for k, v in carry.get("hist", {}).items()}
        for t in rows["ts_s"]:
            hist[int(t)] = hist.get(int(t), 0) + 1
        decided = carry.get("decided")
        horizon = until - 1 - self.limit          # seconds whose look-ahead is final
        out = []
        for t in sorted(hist):
            if t > horizon or (decided is not None and t < decided):
                continue
            ahead = sum(n for s, n in hist.items() if t <= s <= t + self.limit)
            behind = sum(n for s, n in hist.items() if t - self.limit <= s < t)
            if ahead >= 2 and behind == 0:
                out.append({"user_id": key[0], "ts_s": t, "failures": ahead})
        if hist:
            decided = max(decided if decided is not None else horizon + 1, horizon + 1)
        keep_from = (decided if decided is not None else until) - self.limit
        hist = {s: n for s, n in hist.items() if s >= keep_from}
        return out or None, {"hist": {str(k): v for k, v in hist.items()}, "decided": decided}

    def wake(self, carry):
        decided = carry.get("decided")
        pending = [int(s) for s in carry.get("hist", {}) if decided is None or int(s) >= decided]
        return min(pending) + self.limit + 1 if pending else None

    def idle(self, carry, until):
        return not carry.get("hist")


class FollowedBy(OrderedHandler):
    """Paths of a key's rows that satisfy caller-supplied steps one after the other, skipping rows in between.

    ``steps`` maps a name to a condition on a row (a column expression, which
    ``prepare`` evaluates).  A path starts at each distinct time of a row
    satisfying the first step.  It goes on to the earliest row satisfying the next
    step, at the same time or later, and so forth, each less than ``within``
    seconds after the start; a row may serve several paths.  Rows of a path are
    equal in the columns ``same``.  An output row has the key, ``same``, the time
    of each step under its name (null if not reached) and ``status``: the first of
    ``statuses`` for a complete path, the second once event time has passed its limit.
    """

    order = ["ts_s"]
    copies = False

    def __init__(self, keys: list[StructField], steps: Sequence[str], within: int,
                 same: Sequence[StructField] = (), statuses: tuple[str, str] = ("complete", "timeout")):
        self.names, self.within, self.statuses = list(steps), within, statuses
        self.columns = [self.time_col, "steps", *(s.name for s in same)]
        self.output = StructType([*keys, *same, *(StructField(n, LongType()) for n in self.names),
                                  StructField("status", StringType())])
        self.fields = self.output.fieldNames()

    @staticmethod
    def prepare(rows: DataFrame, steps: dict[str, Column]) -> DataFrame:
        """Add ``steps``: a bit for each step that the row satisfies."""
        bits = [F.when(condition, F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(steps.values())]
        return rows.withColumn("steps", reduce(Column.bitwiseOR, bits))

    @staticmethod
    def any_step(steps: dict[str, Column]) -> Column:
        """Whether a row satisfies any step; a condition for ``data_rows``, so that it stays above the watermark."""
        return reduce(Column.__or__, [F.coalesce(condition, F.lit(False)) for condition in steps.values()])

    def _row(self, key, same, times):
        missing = len(self.names) - len(times)
        return dict(zip(self.fields, (*key, *same, *times, *[None] * missing, self.statuses[1 if missing else 0])))

    def release(self, key, rows, carry, until):
        # Per values that a path's rows share: open paths by the number of steps they have reached, and new steps by time.
        open_ = {tuple(same): reached for same, reached in carry.get("open", [])}
        new: dict[tuple, dict] = {same: {} for same in open_}
        for t, steps, *same in rows.records:
            times = new.setdefault(tuple(same), {})
            times[t] = times.get(t, 0) | steps
        out, left, most = [], [], len(self.names)
        for same, times in new.items():
            reached = open_.get(same) or [[] for _ in range(most)]
            for t, steps in times.items():
                # Steps in order, so that a path may take several in one second.
                for n in range(most):
                    if not steps >> n & 1:
                        continue
                    paths = [[t]]
                    if n:
                        waiting, reached[n - 1] = reached[n - 1], []
                        paths = [[*p, t] for p in waiting if t - p[0] < self.within]
                        out += [self._row(key, same, p) for p in waiting if t - p[0] >= self.within]
                    if n + 1 == most:
                        out += [self._row(key, same, p) for p in paths]
                    else:
                        reached[n] += paths
            out += [self._row(key, same, p) for paths in reached for p in paths if p[0] + self.within <= until]
            reached = [[p for p in paths if p[0] + self.within > until] for paths in reached]
            if any(reached):
                left.append([list(same), reached])
        return out or None, {"open": left} if left else {}

    def wake(self, carry):
        return min(p[0] for _, reached in carry["open"] for paths in reached for p in paths) + self.within if carry else None

    def idle(self, carry, until):
        return not carry


class TimeoutAlert(OrderedHandler):
    """Alert when the earliest creation has no pay by ``limit`` seconds after it (inclusive).

    A pay before the creation counts.  After the decision, and for orders
    with pays only, a marker is kept for ``retention`` seconds so a repeated
    creation does not alert twice; then the state expires.
    """

    columns = ["order_id", "ts_s", "event_type"]
    order = ["ts_s", "event_type"]
    output = StructType([StructField("order_id", LongType()), StructField("create_ts", LongType()),
                         StructField("msg", StringType())])

    def __init__(self, limit: int = 900, retention: int = SECONDS_PER_DAY, msg: str = "order timeout"):
        self.limit, self.retention, self.msg = limit, retention, msg

    def release(self, key, rows, carry, until):
        c, p = carry.get("create"), carry.get("pay")
        for t, kind in zip(rows["ts_s"], rows["event_type"]):
            t = int(t)
            if kind == "create" and c is None and not carry.get("decided"):
                c = t
            elif kind == "pay":
                p = t if p is None else min(p, t)
        out = None
        decided = carry.get("decided", False)
        if c is not None and not decided and until > c + self.limit:
            decided = True
            if p is None or p > c + self.limit:
                out = [{"order_id": key[0], "create_ts": c, "msg": self.msg}]
        return out, {"create": c, "pay": p, "decided": decided,
                     "last": max(x for x in (c, p, carry.get("last")) if x is not None)
                     if (c is not None or p is not None) else None}

    def wake(self, carry):
        if carry.get("create") is not None and not carry.get("decided"):
            return carry["create"] + self.limit + 1
        return None

    def idle(self, carry, until):
        last = carry.get("last")
        return last is None or until > last + self.limit + self.retention


class ClickCap(OrderedHandler):
    """Per user: pass the first ``max + 1`` clicks on each ad and day, warn once on the next.

    The carry counts the user's clicks per ad for the days that are still open.
    """

    columns = ["ad_id", "province", "city", "ts_s"]
    order = ["ts_s", "province", "city"]
    output = StructType([
        StructField("kind", StringType()), StructField("user_id", LongType()),
        StructField("ad_id", LongType()), StructField("province", StringType()),
        StructField("city", StringType()), StructField("ts_s", LongType()),
        StructField("day", DateType()), StructField("click_no", IntegerType()),
        StructField("msg", StringType())])

    def __init__(self, max_clicks: int = 100):
        self.max = max_clicks

    def release(self, key, rows, carry, until):
        days = carry.get("days", {})
        out = []
        for ad, province, city, t in rows.records:
            number = t // SECONDS_PER_DAY
            seen = days.setdefault(str(number), {})
            no = seen.get(str(ad), 0) + 1
            if no > self.max + 2:
                continue
            seen[str(ad)] = no
            warn = no == self.max + 2
            out.append({"kind": "warning" if warn else "click", "user_id": key[0], "ad_id": ad, "province": province,
                        "city": city, "ts_s": t, "day": EPOCH_DAY + dt.timedelta(days=number), "click_no": no,
                        "msg": f"Click over {self.max} times today." if warn else None})
        days = {day: seen for day, seen in days.items() if (int(day) + 1) * SECONDS_PER_DAY > until}
        return out or None, {"days": days} if days else {}

    def wake(self, carry):
        return (min(map(int, carry["days"])) + 1) * SECONDS_PER_DAY if carry else None

    def idle(self, carry, until):
        return not carry


class ReceiptMatch(OrderedHandler):
    """Pair the latest pay and latest receipt of a tx_id within a tolerance.

    Rows carry ``side`` ('pay' or 'receipt').  A tx_id is decided once event
    time passes its latest row by the larger tolerance: 'matched', or
    'unmatched_pay' / 'unmatched_receipt' for sides without a match.  Its
    state is then dropped.
    """

    columns = ["tx_id", "side", "ts_s", "order_id", "pay_channel"]
    order = ["ts_s", "side", "order_id", "pay_channel"]
    output = StructType([
        StructField("tx_id", StringType()), StructField("status", StringType()),
        StructField("order_id", LongType()), StructField("pay_ts", LongType()),
        StructField("receipt_ts", LongType()), StructField("pay_channel", StringType())])

    def __init__(self, before: int = 900, after: int = 900):
        self.before, self.after = before, after

    def release(self, key, rows, carry, until):
        pay, rc = carry.get("pay"), carry.get("receipt")
        for side, t, order_id, channel in zip(rows["side"], rows["ts_s"], rows["order_id"], rows["pay_channel"]):
            t = int(t)
            if side == "pay":
                cand = [t, int(order_id)]
                pay = cand if pay is None or cand > pay else pay
            else:
                if rc is None or t > rc[0] or (t == rc[0] and channel < rc[1]):
                    rc = [t, channel]
        latest = max(x[0] for x in (pay, rc) if x is not None) if (pay or rc) else None
        deadline = latest + max(self.before, self.after) + 1 if latest is not None else None
        if deadline is None or until < deadline:
            return None, {"pay": pay, "receipt": rc, "deadline": deadline}
        tx = key[0]
        ok = pay is not None and rc is not None and pay[0] - self.before <= rc[0] <= pay[0] + self.after
        out = []
        if ok:
            out.append({"tx_id": tx, "status": "matched", "order_id": pay[1], "pay_ts": pay[0],
                        "receipt_ts": rc[0], "pay_channel": rc[1]})
        else:
            if pay is not None:
                out.append({"tx_id": tx, "status": "unmatched_pay", "order_id": pay[1], "pay_ts": pay[0],
                            "receipt_ts": None, "pay_channel": None})
            if rc is not None:
                out.append({"tx_id": tx, "status": "unmatched_receipt", "order_id": None, "pay_ts": None,
                            "receipt_ts": rc[0], "pay_channel": rc[1]})
        return out, {}

    def wake(self, carry):
        return carry.get("deadline")

    def idle(self, carry, until):
        return not carry


class AdjacentSteps(OrderedHandler):
    """Matches of caller-supplied steps on adjacent rows of a key, spanning less than ``within``.

    ``steps`` are functions from a row (a dict of ``columns``) to true or
    false, one for each row of a match; matches may overlap.  ``emit`` turns
    the matching rows into an output row.
    """

    def __init__(self, steps, within: int, columns: list[str], order: list[str], output: StructType, emit):
        self.steps, self.within, self.emit = list(steps), within, emit
        self.columns, self.order, self.output = columns, order, output

    def release(self, key, rows, carry, until):
        k = len(self.steps)
        last = [dict(zip(self.columns, r)) for r in carry.get("last", [])]
        out = []
        for row in rows.dicts():
            last = [*last, row][-k:]
            if (len(last) == k and last[-1][self.time_col] - last[0][self.time_col] < self.within
                    and all(step(r) for step, r in zip(self.steps, last))):
                out.append(self.emit(last))
        keep = last[1 - k:] if k > 1 else []
        return out or None, {"last": [[r[c] for c in self.columns] for r in keep]}

    def idle(self, carry, until):
        last = carry.get("last")
        return not last or until - last[-1][self.columns.index(self.time_col)] >= self.within


class KeyedFunction(OrderedHandler):
    """A user function with state and a timer per key.

    ``function(key, rows, state, until)`` gets a key's new rows in order (dicts
    of ``columns``), the state it returned last (None at first) and the time
    up to which all rows are known.  It returns output rows, a JSON-able state
    (None drops the key) and the time at which it wants to be called again even
    without new rows (or None).
    """

    def __init__(self, function, columns: list[str], order: list[str], output: StructType):
        self.function, self.columns, self.order, self.output = function, columns, order, output

    def release(self, key, rows, carry, until):
        timer = carry.get("timer")
        if not len(rows) and (timer is None or until < timer):
            return None, carry
        out, state, timer = self.function(key, rows.dicts(), carry.get("state"), until)
        return out or None, {} if state is None else {"state": state, "timer": timer}

    def wake(self, carry):
        return carry.get("timer")

    def idle(self, carry, until):
        return not carry
