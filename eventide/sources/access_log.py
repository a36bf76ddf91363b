"""Web access-log lines to typed request rows.

A line is ``ip - user dd/MM/yyyy:HH:mm:ss +zone METHOD url``.  It is split
at every single space with empty tokens kept, so a doubled space shifts the
later tokens.  Tokens 0, 2, 3, 5 and 6 are ip, user, time, method and url;
token 4 and any tokens after the url are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
# Exact shape of the time token; the parser then rejects impossible dates.
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
MIN_TOKENS = 7


def _log_time(token: Column, zone: str) -> Column:
    parsed = F.try_to_timestamp(token, F.lit(TIME_FORMAT))
    if zone != "UTC":
        parsed = F.to_utc_timestamp(parsed, zone)
    return F.when(token.rlike(TIME_SHAPE), parsed)


def parse_access_log(lines: DataFrame, line_col: str = "line",
                     zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Split lines into (parsed rows, quarantined lines).

    Parsed rows have ip, user, ts, method, url; ``ts`` is the time token read
    in ``zone`` (the session must be in UTC).  Quarantined rows keep the raw
    line with a ``reason``.
    """
    tokens = F.split(F.col(line_col), " ", -1)
    staged = lines.select(
        F.col(line_col).alias("line"),
        tokens.alias("tokens"),
    ).select(
        "line",
        F.size("tokens").alias("n_tokens"),
        F.get("tokens", 0).alias("ip"),
        F.get("tokens", 2).alias("user"),
        _log_time(F.get("tokens", 3), zone).alias("ts"),
        F.get("tokens", 5).alias("method"),
        F.get("tokens", 6).alias("url"),
    )
    ok = (F.col("n_tokens") >= MIN_TOKENS) & F.col("ts").isNotNull()
    parsed = staged.where(ok).select("ip", "user", "ts", "method", "url")
    reason = (F.when(F.col("line").isNull(), F.lit("null line"))
              .when(F.col("n_tokens") < MIN_TOKENS, F.lit("too few tokens"))
              .otherwise(F.lit("bad time")))
    quarantine = (staged.where(~F.coalesce(ok, F.lit(False)))
                  .select("line", reason.alias("reason")))
    return parsed, quarantine


def is_static_asset(url: Column) -> Column:
    """True for stylesheet and script URLs: ending in '.css' or '.js', case-sensitive.

    The whole URL is tested, query string included, so '/a.js?v=1' is not an asset.
    """
    return url.endswith(".css") | url.endswith(".js")


def drop_static_assets(requests: DataFrame, url_col: str = "url") -> DataFrame:
    """Keep requests whose URL is not a stylesheet or script."""
    return requests.where(~is_static_asset(F.col(url_col)))
