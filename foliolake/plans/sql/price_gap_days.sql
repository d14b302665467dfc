-- Per instrument: price coverage and its longest gap between priced days
-- (common table expressions).  Ties on the gap length go to the earliest gap.
WITH priced AS (
    SELECT ticker, date,
           LEAD(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM denormalized_prices
),
gaps AS (
    SELECT ticker,
           date                      AS gap_start,
           next_date                 AS gap_end,
           datediff(next_date, date) AS gap_days,
           ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY datediff(next_date, date) DESC, date)
               AS gap_rank
    FROM priced
    WHERE next_date IS NOT NULL
),
coverage AS (
    SELECT ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS price_days
    FROM denormalized_prices
    GROUP BY ticker
)
SELECT c.ticker,
       c.first_date,
       c.last_date,
       c.price_days,
       COALESCE(g.gap_days, 0) AS longest_gap_days,
       g.gap_start,
       g.gap_end
FROM coverage c
LEFT JOIN gaps g ON c.ticker = g.ticker AND g.gap_rank = 1
