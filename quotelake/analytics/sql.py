"""DuckDB SQL equivalents of the market reports."""

from quotelake.functions.sql import as_amount, finite, utc
from quotelake.operators.sql import CURRENT_QUOTES, IS_TRADED
from quotelake.schemas import MEASURES

_FINITE_MEASURES = ", ".join(
    f"""{finite(f'"{name}"')} AS "{name}" """ for name in MEASURES
)

# Current quotes with finite double measures and decimal volumes. LISTED_QUOTES adds the contract terms.
MEASURED_QUOTES = f"""(
SELECT * REPLACE ({_FINITE_MEASURES}, {as_amount("volume_contracts")} AS volume_contracts,
                  {as_amount("volume_usdt")} AS volume_usdt)
FROM {CURRENT_QUOTES})"""


def _join_listings(quotes: str) -> str:
    return f"""(
    SELECT q.* EXCLUDE (underlying, type, strike), l.underlying, l.type, l.strike, {utc("l.expires_at")} AS expires_at
    FROM {quotes} q JOIN option_listings l USING (symbol))"""


LISTED_QUOTES = _join_listings(MEASURED_QUOTES)

USABLE_TICKS = f"""(
SELECT DISTINCT tick_id, underlying, {utc("ticked_at")} AS tick_time, price
FROM index_ticks WHERE isfinite(price) AND price > 0)"""

QUOTES_WITH_SPOT = f"""(
SELECT q.*, spot, tick_time AS spot_at
FROM {LISTED_QUOTES} q
ASOF LEFT JOIN (SELECT underlying, tick_time, arg_max(price, tick_id) AS spot FROM {USABLE_TICKS} GROUP BY ALL) t
  ON q.underlying = t.underlying AND q.hour_end >= t.tick_time)"""

HOURLY_RETURNS = f"""(
WITH closes AS (
  SELECT underlying, date_trunc('hour', tick_time) AS hour_start, last(price ORDER BY tick_time, tick_id) AS price
  FROM {USABLE_TICKS} GROUP BY ALL)
SELECT a.underlying, a.hour_start, ln(a.price / b.price) AS log_return
FROM closes a JOIN closes b ON a.underlying = b.underlying AND a.hour_start = b.hour_start + INTERVAL 1 HOUR)"""

HOURLY_GRID = f"""
WITH quotes AS {MEASURED_QUOTES},
grid AS (
  SELECT symbol, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM quotes GROUP BY symbol)
SELECT g.symbol, g.hour_start, bool_or(q.hour_start = g.hour_start) AS quoted,
       arg_max(mark_price, q.hour_start)::FLOAT AS mark_price, arg_max(mark_iv, q.hour_start)::FLOAT AS mark_iv,
       arg_max(openinterest_contracts, q.hour_start)::FLOAT AS openinterest_contracts
FROM grid g JOIN quotes q
  ON q.symbol = g.symbol AND q.hour_start BETWEEN g.hour_start - INTERVAL 24 HOUR AND g.hour_start
GROUP BY g.symbol, g.hour_start
"""

DAILY_BARS = f"""
SELECT date, symbol, count(*) AS quotes, count(*) FILTER (traded) AS traded_hours,
       (arg_min(open, hour) FILTER (traded))::FLOAT AS open, (max(high) FILTER (traded))::FLOAT AS high,
       (min(low) FILTER (traded))::FLOAT AS low, (arg_max(close, hour) FILTER (traded))::FLOAT AS close,
       coalesce(sum(volume_contracts) FILTER (traded), 0)::DECIMAL(28, 2) AS volume_contracts,
       coalesce(sum(volume_usdt) FILTER (traded), 0)::DECIMAL(28, 2) AS volume_usdt,
       arg_max(openinterest_contracts, hour)::FLOAT AS open_interest
FROM (SELECT *, volume_contracts > 0 AS traded FROM {MEASURED_QUOTES}) GROUP BY date, symbol
"""

ROLLING_ACTIVITY = f"""
WITH quotes AS (SELECT *, volume_contracts > 0 AND volume_usdt > 0 AS priced FROM {MEASURED_QUOTES})
SELECT q.date, q.hour, q.symbol, count(*) AS quotes_24h,
       sum(greatest(w.volume_contracts, 0))::DECIMAL(28, 2) AS volume_24h,
       sum(w.volume_usdt) FILTER (w.priced) / sum(w.volume_contracts) FILTER (w.priced) AS vwap_24h,
       max(q.openinterest_contracts - y.openinterest_contracts) AS interest_change_24h
FROM quotes q
JOIN quotes w ON w.symbol = q.symbol AND w.hour_start BETWEEN q.hour_start - INTERVAL 23 HOUR AND q.hour_start
LEFT JOIN quotes y ON y.symbol = q.symbol AND y.hour_start = q.hour_start - INTERVAL 24 HOUR
GROUP BY q.date, q.hour, q.symbol
"""

MOST_TRADED = f"""
SELECT date, underlying, (row_number() OVER (same_day ORDER BY turnover DESC, symbol))::INTEGER AS rank_no,
       symbol, turnover, turnover / sum(turnover) OVER same_day AS share
FROM (SELECT date, underlying, symbol, sum(volume_usdt)::DECIMAL(28, 2) AS turnover
      FROM {LISTED_QUOTES} WHERE volume_usdt > 0 GROUP BY ALL)
WINDOW same_day AS (PARTITION BY date, underlying) QUALIFY rank_no <= 10
"""

VOLUME_TOTALS = f"""
SELECT (3 - bit_count(grouping(date, underlying, expires_at)))::INTEGER AS depth, date, underlying, expires_at,
       sum(if(type = 'C', volume_contracts, 0))::DECIMAL(28, 2) AS call_volume,
       sum(if(type = 'P', volume_contracts, 0))::DECIMAL(28, 2) AS put_volume,
       put_volume / nullif(call_volume, 0) AS put_call_ratio, count(DISTINCT symbol) AS traded_contracts
FROM {LISTED_QUOTES} WHERE volume_contracts > 0 GROUP BY ROLLUP (date, underlying, expires_at) HAVING count(*) > 0
"""

SPREADS_BY_HOUR = f"""
SELECT underlying, type, hour, count(*) AS quotes, median(price_diff) AS median_price_diff,
       median(iv_spread) AS median_iv_spread, max(iv_spread) AS max_iv_spread,
       count(*) FILTER (iv_spread < 0) AS negative_spreads
FROM (SELECT *, {finite("high - low")} AS price_diff, {finite("best_sell_iv - best_buy_iv")} AS iv_spread
      FROM {CURRENT_QUOTES} WHERE {IS_TRADED})
GROUP BY underlying, type, hour
"""

PRICED_QUOTES = f"""
SELECT date, hour, symbol, underlying, spot, spot_at, strike / spot AS moneyness,
       (epoch_us(expires_at) - epoch_us(hour_end)) / 3.6e9 AS hours_to_expiry
FROM {QUOTES_WITH_SPOT}
"""

CURRENT_CHAINS = f"""
WITH contracts AS (
  SELECT *, max(hour_end) OVER (PARTITION BY underlying) AS as_of FROM {_join_listings(CURRENT_QUOTES)}
  QUALIFY hour_end = max(hour_end) OVER (PARTITION BY symbol) AND expires_at > as_of)
SELECT underlying, expires_at, strike, as_of,
       c.best_bid_price AS call_bid, c.best_ask_price AS call_ask, c.mark_iv AS call_iv,
       c.openinterest_contracts AS call_interest,
       p.best_bid_price AS put_bid, p.best_ask_price AS put_ask, p.mark_iv AS put_iv,
       p.openinterest_contracts AS put_interest
FROM (FROM contracts WHERE type = 'C') c
FULL JOIN (FROM contracts WHERE type = 'P') p USING (underlying, expires_at, strike, as_of)
"""

GREEK_TOTALS = f"""
SELECT underlying, date, hour, type, count(*) AS contracts, sum(openinterest_contracts) AS open_interest,
       sum(delta * openinterest_contracts) AS delta_exposure, sum(gamma * openinterest_contracts) AS gamma_exposure,
       sum(vega * openinterest_contracts) AS vega_exposure, sum(theta * openinterest_contracts) AS theta_exposure
FROM {LISTED_QUOTES} WHERE openinterest_contracts > 0 GROUP BY ALL
"""

IMPLIED_FORWARDS = f"""
WITH books AS (
  SELECT *, (best_bid_price + best_ask_price) / 2 AS mid FROM {LISTED_QUOTES}
  WHERE best_bid_price > 0 AND best_bid_price <= best_ask_price)
SELECT underlying, date, hour, expires_at, count(*) AS pairs, median(strike + c.mid - p.mid) AS forward,
       max(strike + c.best_bid_price - p.best_ask_price) AS forward_bid,
       min(strike + c.best_ask_price - p.best_bid_price) AS forward_ask
FROM books c JOIN books p USING (underlying, date, hour, expires_at, strike)
WHERE c.type = 'C' AND p.type = 'P' GROUP BY ALL
"""

VERTICAL_ARBITRAGE = f"""
WITH quotes AS {LISTED_QUOTES}
SELECT date, hour, sold.symbol, bought.symbol AS buy_symbol, sold.best_bid_price - bought.best_ask_price AS profit
FROM quotes sold JOIN quotes bought USING (underlying, date, hour, expires_at, type)
WHERE bought.best_ask_price > 0 AND profit > 0
  AND (type = 'C' AND bought.strike < sold.strike OR type = 'P' AND bought.strike > sold.strike)
QUALIFY row_number() OVER (
  PARTITION BY date, hour, sold.symbol ORDER BY bought.best_ask_price, abs(bought.strike - sold.strike)) = 1
"""

MAX_PAIN_STRIKES = f"""
WITH positions AS (
  SELECT date, underlying, expires_at, symbol, type, strike,
         floor(arg_max(openinterest_contracts, hour) + 0.5)::DECIMAL(19, 0) AS interest
  FROM {LISTED_QUOTES} GROUP BY ALL HAVING interest > 0),
payouts AS (
  SELECT date, underlying, expires_at, price,
         sum(interest * greatest(CASE type WHEN 'C' THEN price - strike WHEN 'P' THEN strike - price END, 0)) AS paid
  FROM (SELECT DISTINCT date, underlying, expires_at, strike AS price FROM positions)
  JOIN positions USING (date, underlying, expires_at) GROUP BY ALL)
SELECT date, underlying, expires_at, first(price ORDER BY paid, price) AS pain_strike, min(paid)::DOUBLE AS payout,
       count(*) AS strikes
FROM payouts GROUP BY ALL
"""

TERM_STRUCTURE = f"""
WITH expiries AS (
  SELECT underlying, date, hour, (epoch_us(expires_at) - epoch_us(hour_end)) / 8.64e10 AS t,
         first(mark_iv ORDER BY abs(delta - 0.5), strike) AS v
  FROM {LISTED_QUOTES} WHERE type = 'C' AND delta IS NOT NULL AND mark_iv > 0 AND expires_at > hour_end GROUP BY ALL),
brackets AS (
  SELECT underlying, date, hour, tenor_days,
         max(t) FILTER (t <= tenor_days) AS t0, arg_max(v, t) FILTER (t <= tenor_days) AS v0,
         min(t) FILTER (t >= tenor_days) AS t1, arg_min(v, t) FILTER (t >= tenor_days) AS v1
  FROM (SELECT *, unnest([7, 30, 90]) AS tenor_days FROM expiries) GROUP BY underlying, date, hour, tenor_days)
SELECT underlying, date, hour, tenor_days,
       CASE WHEN t0 < t1
            THEN sqrt((v0 * v0 * t0 * (t1 - tenor_days) + v1 * v1 * t1 * (tenor_days - t0)) / (t1 - t0) / tenor_days)
            ELSE coalesce(v0, v1) END AS atm_iv,
       t0 IS NULL OR t1 IS NULL AS extrapolated
FROM brackets
"""

DELTA_SKEW = f"""
WITH sides AS (
  SELECT underlying, date, hour, expires_at, type, target,
         max(delta) FILTER (delta <= target) AS d0, min(delta) FILTER (delta >= target) AS d1,
         first(mark_iv ORDER BY delta DESC, strike) FILTER (delta <= target) AS v0,
         first(mark_iv ORDER BY delta, strike) FILTER (delta >= target) AS v1,
         if(d0 = d1, v0, v0 + (v1 - v0) * (target - d0) / (d1 - d0)) AS iv
  FROM (SELECT *, if(type = 'C', 0.25, -0.25) AS target FROM {LISTED_QUOTES})
  WHERE delta IS NOT NULL AND mark_iv > 0 GROUP BY underlying, date, hour, expires_at, type, target)
SELECT underlying, date, hour, expires_at, max(iv) FILTER (type = 'C') AS call_iv,
       max(iv) FILTER (type = 'P') AS put_iv, put_iv / call_iv AS skew_ratio
FROM sides GROUP BY underlying, date, hour, expires_at
"""

REALIZED_AND_IMPLIED_VOLATILITY = f"""
WITH realized AS (
  SELECT underlying, hour_start::DATE AS date, count(*) AS n, sqrt(8760 * avg(log_return ** 2)) AS realized_vol
  FROM {HOURLY_RETURNS} GROUP BY ALL),
implied AS (
  SELECT underlying, date, avg(mark_iv) AS implied_vol FROM {MEASURED_QUOTES}
  WHERE underlying IS NOT NULL AND mark_iv > 0 AND abs(delta) BETWEEN 0.25 AND 0.75 GROUP BY ALL)
SELECT underlying, date, coalesce(n, 0) AS return_count, realized_vol, implied_vol
FROM realized FULL JOIN implied USING (underlying, date)
"""

_CORRELATIONS = f"""
series AS (SELECT underlying, hour_start, median(mark_iv) AS iv FROM {LISTED_QUOTES} WHERE mark_iv > 0 GROUP BY ALL),
correlations AS (
  SELECT a.underlying, b.underlying AS peer, corr(a.iv, b.iv) AS correlation, count(*) AS common_hours
  FROM series a JOIN series b ON a.hour_start = b.hour_start AND a.underlying != b.underlying
  GROUP BY ALL HAVING count(*) >= 10 AND min(a.iv) < max(a.iv) AND min(b.iv) < max(b.iv))"""

CORRELATED_PEERS = f"""
WITH {_CORRELATIONS}
SELECT underlying,
       (row_number() OVER (PARTITION BY underlying ORDER BY round(correlation, 12) DESC, peer))::INTEGER AS rank_no,
       peer, correlation, common_hours
FROM correlations QUALIFY rank_no <= 3
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS},
reachable AS (
  SELECT underlying, underlying AS member FROM series
  UNION
  SELECT r.underlying, peer FROM reachable r JOIN correlations c ON c.underlying = r.member AND correlation >= 0.9)
SELECT underlying, min(member) AS group_name, count(*) AS group_size FROM reachable GROUP BY underlying
"""

DOMINANT_UNDERLYINGS = """
SELECT date, underlying, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY date))::BIGINT AS date_rows
FROM quote_history WHERE date IS NOT NULL AND underlying IS NOT NULL
GROUP BY date, underlying QUALIFY 100 * estimated_rows > date_rows
"""

SHARD_RANGES = f"""
WITH placed AS (
  SELECT date, hour, symbol, rank() OVER (ORDER BY date NULLS FIRST, hour NULLS FIRST, symbol NULLS FIRST) AS place,
         (place - 1) * 16 // count(*) OVER () AS share
  FROM quote_history WHERE {IS_TRADED})
SELECT (row_number() OVER (ORDER BY share))::INTEGER AS shard, first(date ORDER BY place) AS from_date,
       first(hour ORDER BY place) AS from_hour, first(symbol ORDER BY place) AS from_symbol, count(*) AS row_count
FROM placed GROUP BY share
"""
