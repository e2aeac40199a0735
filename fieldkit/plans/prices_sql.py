"""Reference SQL (DuckDB dialect) for the price jobs, over a view named
``quotes``.  It restates each job's definition with plain whole-series windows,
so tests can compare the blocked Spark jobs with it row for row."""

# The clean price table: the latest arrival per (symbol, ts), ties to the
# greatest usable price; a price is usable when finite and above zero.
CLEAN_SERIES_CTE = """
clean AS (
  SELECT symbol, ts,
         CASE WHEN isfinite(price) AND price > 0 THEN price END AS price, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, ts
      ORDER BY received_at DESC,
               CASE WHEN isfinite(price) AND price > 0 THEN price ELSE -1 END DESC) AS pick
    FROM quotes) AS q
  WHERE pick = 1
),
series AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
         last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM clean
)"""


def sma_expr(n: int) -> str:
    frame = f"(PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(price) OVER {frame} = {n} THEN avg(price) OVER {frame} END"


def crossover_ctes(short: int, long: int) -> str:
    """CTEs ``ma`` and ``ma_sig``: the SMA crossover signal with returns."""
    return f"""
ma AS (
  SELECT *, {sma_expr(short)} AS short_ma, {sma_expr(long)} AS long_ma FROM series
),
ma_up AS (
  SELECT *, CASE WHEN short_ma - long_ma > 1e-12 * abs(long_ma) THEN 1 ELSE 0 END AS up,
         filled / nullif(lag(filled) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret
  FROM ma
),
ma_sig AS (
  SELECT *, CAST(coalesce(up - lag(up) OVER (PARTITION BY symbol ORDER BY ts), 0) AS INTEGER) AS signal
  FROM ma_up
)"""


def backtest_ctes(source: str, cost: float = 0.001) -> str:
    """CTEs ``pos`` and ``bt`` over a CTE with (symbol, ts, ret, signal)."""
    return f"""
pos AS (
  SELECT *, CAST(coalesce(last_value(CASE WHEN signal = 1 THEN 1 WHEN signal = -1 THEN 0 END
           IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS position
  FROM {source}
),
bt AS (
  SELECT *, coalesce(lag(position) OVER (PARTITION BY symbol ORDER BY ts), 0) * ret
            - abs(signal) * {cost} AS strategy_ret
  FROM pos
)"""


# Per symbol: total and buy-and-hold return of the 20/50 SMA crossover after a
# 0.001 cost per signal, their difference and the number of signals.
SMA_BACKTEST_REPORT_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {crossover_ctes(20, 50)}, {backtest_ctes("ma_sig")}
SELECT symbol,
       CASE WHEN count(strategy_ret) > 0 THEN product(1 + strategy_ret) - 1 END AS total_return,
       CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS buy_hold_return,
       (CASE WHEN count(strategy_ret) > 0 THEN product(1 + strategy_ret) - 1 END)
         - (CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END) AS excess_return,
       CAST(count_if(signal <> 0) AS BIGINT) AS num_trades
FROM bt GROUP BY symbol
"""

# The clean price table itself.
QUOTES_CLEAN_LOAD_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT symbol, ts, price, received_at FROM clean
"""

# Simple moving averages over 20 and 50 rows.
SMA_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT symbol, ts, price, {sma_expr(20)} AS sma_20, {sma_expr(50)} AS sma_50 FROM series
"""

# The 20/50 SMA crossover signal.
SMA_CROSSOVER_SIGNALS_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {crossover_ctes(20, 50)}
SELECT symbol, ts, short_ma, long_ma, signal FROM ma_sig
"""

# Simple returns after forward-filling missing prices.
SIMPLE_RETURNS_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT symbol, ts,
       filled / nullif(lag(filled) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret
FROM series
"""

# The next row's simple return.
FORWARD_RETURNS_SQL = f"""
WITH {CLEAN_SERIES_CTE},
r AS (SELECT symbol, ts,
        filled / nullif(lag(filled) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret
      FROM series)
SELECT symbol, ts, lead(ret) OVER (PARTITION BY symbol ORDER BY ts) AS forward_ret FROM r
"""

# Row-to-row change split into gain and loss.
GAINS_LOSSES_SQL = f"""
WITH {CLEAN_SERIES_CTE},
c AS (SELECT symbol, ts, price - lag(price) OVER (PARTITION BY symbol ORDER BY ts) AS change
      FROM series)
SELECT symbol, ts, change,
       CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
       CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss
FROM c
"""

# Long/flat positions of the 20/50 SMA crossover.
POSITIONS_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {crossover_ctes(20, 50)}, {backtest_ctes("ma_sig")}
SELECT symbol, ts, signal, position FROM pos
"""

# Per-row after-cost return of the 20/50 SMA crossover.
STRATEGY_RETURNS_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {crossover_ctes(20, 50)}, {backtest_ctes("ma_sig")}
SELECT symbol, ts, signal, position, ret, strategy_ret FROM bt
"""

# Running growth factors of the strategy and of buy-and-hold.
EQUITY_CURVES_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {crossover_ctes(20, 50)}, {backtest_ctes("ma_sig")}
SELECT symbol, ts,
  CASE WHEN strategy_ret IS NOT NULL THEN exp(sum(ln(1 + strategy_ret)) OVER (PARTITION BY symbol
       ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS strategy_equity,
  CASE WHEN ret IS NOT NULL THEN exp(sum(ln(1 + ret)) OVER (PARTITION BY symbol
       ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS buy_hold_equity
FROM bt
"""

# Raw feed rows with an unusable price and why.
QUOTES_QUARANTINE_SQL = """
SELECT symbol, ts, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, received_at,
       CASE WHEN price IS NULL OR isnan(price) THEN 'missing'
            WHEN isinf(price) THEN 'infinite'
            ELSE 'non_positive' END AS reason
FROM quotes
WHERE price IS NULL OR isnan(price) OR isinf(price) OR price <= 0
"""

# Rows and missing values per feed column.
QUOTES_NULL_COUNTS_SQL = """
SELECT 'symbol' AS "column", count(*) AS n_rows, count_if(symbol IS NULL) AS n_missing FROM quotes
UNION ALL SELECT 'ts', count(*), count_if(ts IS NULL) FROM quotes
UNION ALL SELECT 'price', count(*), count_if(price IS NULL OR isnan(price)) FROM quotes
UNION ALL SELECT 'received_at', count(*), count_if(received_at IS NULL) FROM quotes
"""

# Error of the 10-row SMA as a predictor of price.
_SMA10_PAIRS = f"""
WITH {CLEAN_SERIES_CTE},
p AS (SELECT symbol, price AS actual, {sma_expr(10)} AS predicted FROM series),
syms AS (SELECT DISTINCT symbol FROM series),
pairs AS (SELECT * FROM p WHERE predicted IS NOT NULL)
"""

MEAN_ABSOLUTE_ERROR_SQL = _SMA10_PAIRS + """
SELECT s.symbol, (SELECT avg(abs(actual - predicted)) FROM pairs WHERE pairs.symbol = s.symbol) AS mae
FROM syms s
"""

ROOT_MEAN_SQUARED_ERROR_SQL = _SMA10_PAIRS + """
SELECT s.symbol, (SELECT sqrt(avg((actual - predicted) * (actual - predicted))) FROM pairs
                  WHERE pairs.symbol = s.symbol) AS rmse
FROM syms s
"""

MEAN_ABSOLUTE_PERCENTAGE_ERROR_SQL = _SMA10_PAIRS + """
SELECT s.symbol, (SELECT 100 * avg(abs((actual - predicted) / actual)) FROM pairs
                  WHERE pairs.symbol = s.symbol AND actual <> 0) AS mape
FROM syms s
"""

# Percent of crossover signals matching the sign of the same row's return.
DIRECTION_ACCURACY_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {crossover_ctes(20, 50)}
SELECT symbol,
  coalesce(100.0 * count_if(signal <> 0 AND sign(ret) = signal)
           / nullif(count_if(signal <> 0), 0), 0.0) AS direction_accuracy
FROM ma_sig GROUP BY symbol
"""

# The latest usable forecast per (symbol, ts, model).
_LATEST_FORECASTS_CTE = """
fc AS (
  SELECT symbol, ts, model, p AS predicted FROM (
    SELECT symbol, ts, model, CASE WHEN isnan(predicted) THEN NULL ELSE predicted END AS p,
           row_number() OVER (PARTITION BY symbol, ts, model
             ORDER BY issued_at DESC, CASE WHEN isnan(predicted) THEN NULL ELSE predicted END
             DESC NULLS LAST) AS pick
    FROM forecasts) AS f
  WHERE pick = 1 AND p IS NOT NULL
)"""

# Forecasts paired with the clean price of the same bar.
ALIGN_SERIES_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {_LATEST_FORECASTS_CTE}
SELECT fc.symbol, fc.model, fc.ts, clean.price AS actual, fc.predicted
FROM fc JOIN clean ON fc.symbol = clean.symbol AND fc.ts = clean.ts
"""

# Forecast error per symbol and model; null metrics when any actual is missing.
FORECAST_EVALUATION_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {_LATEST_FORECASTS_CTE},
pairs AS (SELECT fc.symbol, fc.model, clean.price AS actual, fc.predicted
          FROM fc JOIN clean ON fc.symbol = clean.symbol AND fc.ts = clean.ts)
SELECT symbol, model,
  CASE WHEN count_if(actual IS NULL) = 0 THEN avg(abs(actual - predicted)) END AS mae,
  CASE WHEN count_if(actual IS NULL) = 0 THEN sqrt(avg((actual - predicted) * (actual - predicted))) END AS rmse,
  CASE WHEN count_if(actual IS NULL) = 0
       THEN 100 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) END AS mape,
  CAST(count(*) AS BIGINT) AS sample_size
FROM pairs GROUP BY symbol, model
"""
