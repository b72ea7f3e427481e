"""Plain SQL statements of what the jobs compute, for cross-checking.

Each statement runs in DuckDB over the input tables registered as views under
their own names (``bars``, ``holidays``, ``memberships``, ...). The tests run
the Spark job and the statement on the same small tables and compare the
results row by row. The statements are written for clarity, not speed.

The shared building blocks are common table expressions that mirror the
library's operators: ``clean`` (latest bar per symbol and day), ``cal`` (the
session calendar), ``panel`` (aligned and filled prices), ``rets`` (daily
returns of the panel close), ``boll`` (Bollinger value ``z``).
"""

from __future__ import annotations

# Latest version of each (symbol, day), NaN as NULL; field ties take the largest non-null.
# NaN is recognised by its text form: some stored NaN payloads escape DuckDB's isnan().
CLEAN_BARS_CTE = """
raw_bars AS (
  SELECT symbol, bar_date, received_at,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume,
         CASE WHEN lower(CAST(actual_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE actual_close END AS actual_close
  FROM bars),
ranked_bars AS (
  SELECT *, max(received_at) OVER (PARTITION BY symbol, bar_date) AS latest,
         count(*) OVER (PARTITION BY symbol, bar_date) AS n_rows
  FROM raw_bars),
clean AS (
  SELECT symbol, bar_date, max(open) AS open, max(high) AS high, max(low) AS low,
         max(close) AS close, max(volume) AS volume, max(actual_close) AS actual_close,
         max(received_at) AS received_at, max(n_rows) AS versions
  FROM ranked_bars WHERE received_at = latest GROUP BY symbol, bar_date)
"""

# Weekdays of the feed's span that are not holidays, numbered from 0.
CALENDAR_CTE = """
span AS (SELECT min(bar_date) AS lo, max(bar_date) AS hi FROM bars),
cal AS (
  SELECT CAST(d AS DATE) AS session_date,
         CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS session
  FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT closed_on FROM holidays)),
last_session AS (SELECT max(session) AS last_s FROM cal)
"""

# Every symbol on every session; forward fill, backward fill, then 1.0.
PANEL_CTE = """
symbols AS (SELECT DISTINCT symbol FROM bars),
aligned AS (
  SELECT s.symbol, c.session_date, c.session, b.open, b.high, b.low, b.close,
         b.volume, b.actual_close, b.received_at, b.received_at IS NOT NULL AS observed
  FROM symbols s CROSS JOIN cal c
  LEFT JOIN clean b ON b.symbol = s.symbol AND b.bar_date = c.session_date),
panel AS (
  SELECT symbol, session_date, session,
    coalesce(last_value(open IGNORE NULLS) OVER w_run, first_value(open IGNORE NULLS) OVER w_all, 1.0) AS open,
    coalesce(last_value(high IGNORE NULLS) OVER w_run, first_value(high IGNORE NULLS) OVER w_all, 1.0) AS high,
    coalesce(last_value(low IGNORE NULLS) OVER w_run, first_value(low IGNORE NULLS) OVER w_all, 1.0) AS low,
    coalesce(last_value(close IGNORE NULLS) OVER w_run, first_value(close IGNORE NULLS) OVER w_all, 1.0) AS close,
    coalesce(last_value(volume IGNORE NULLS) OVER w_run, first_value(volume IGNORE NULLS) OVER w_all, 1.0) AS volume,
    coalesce(last_value(actual_close IGNORE NULLS) OVER w_run, first_value(actual_close IGNORE NULLS) OVER w_all, 1.0) AS actual_close,
    observed, received_at
  FROM aligned
  WINDOW w_run AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_all AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
"""

# Daily simple return of the panel close: 0 on the first session, NULL after a zero close.
RETURNS_CTE = """
rets AS (
  SELECT symbol, session_date, session, close, actual_close, observed,
         CASE WHEN session = 0 THEN 0.0
              WHEN lag(close) OVER w = 0 THEN NULL
              ELSE close / lag(close) OVER w - 1 END AS ret
  FROM panel WINDOW w AS (PARTITION BY symbol ORDER BY session))
"""

# Rolling 20-session Bollinger statistics of the panel close.
BOLLINGER_CTE = """
roll AS (
  SELECT symbol, session_date, session, close,
         count(close) OVER w AS n, avg(close) OVER w AS m, stddev_samp(close) OVER w AS sd,
         max(close) OVER w AS hi, min(close) OVER w AS lo
  FROM panel WINDOW w AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
boll AS (
  SELECT symbol, session_date, session, close,
         CASE WHEN n = 20 THEN m END AS mean,
         CASE WHEN n = 20 THEN sd END AS std,
         CASE WHEN n = 20 AND hi > lo THEN (close - m) / sd ELSE 0.0 END AS z
  FROM roll)
"""

MARKET_CTES = ",".join([CLEAN_BARS_CTE, CALENDAR_CTE, PANEL_CTE])


def with_market(*extra_ctes: str) -> str:
    """``WITH`` clause holding the market CTEs plus ``extra_ctes``."""
    return "WITH " + ",".join([MARKET_CTES, *extra_ctes])
