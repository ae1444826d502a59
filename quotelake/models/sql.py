"""DuckDB SQL implementations of the closed-form models."""

from quotelake.analytics.sql import LISTED_QUOTES

# Min-max formula for non-increasing isotonic regression: the fitted value at point p is the minimum over starts
# a <= p of the maximum over ends b >= p of the mean price on [a, b].
REPAIRED_PRICES = f"""
WITH points AS (
  SELECT date, hour, symbol, mark_price, dense_rank() OVER (ORDER BY underlying, date, hour, expires_at, type) AS curve,
         row_number() OVER by_strike AS place, sum(mark_price) OVER by_strike AS total
  FROM {LISTED_QUOTES} WHERE type IN ('C', 'P') AND mark_price >= 0
  WINDOW by_strike AS (
    PARTITION BY underlying, date, hour, expires_at, type ORDER BY if(type = 'C', strike, -strike), symbol)),
from_each_start AS (
  SELECT p.date, p.hour, p.symbol, p.mark_price, a.place,
         max((b.total - a.total + a.mark_price) / (b.place - a.place + 1)) AS greatest_mean
  FROM points p
  JOIN points a ON a.curve = p.curve AND a.place <= p.place
  JOIN points b ON b.curve = p.curve AND b.place >= p.place
  GROUP BY ALL)
SELECT date, hour, symbol, mark_price, min(greatest_mean) AS repaired_price FROM from_each_start GROUP BY ALL
"""
