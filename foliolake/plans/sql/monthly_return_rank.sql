-- Rank instruments within their asset class by monthly price return (window
-- functions).  A month's close is the close on its latest priced date; the
-- return compares it with the previous month that has prices.
WITH month_close AS (
    SELECT ticker,
           year(date)                AS year,
           month(date)               AS month,
           max_by(close_price, date) AS month_close
    FROM denormalized_prices
    GROUP BY ticker, year(date), month(date)
),
monthly AS (
    SELECT ticker, year, month,
           month_close / LAG(month_close) OVER (PARTITION BY ticker ORDER BY year, month) - 1
               AS monthly_return
    FROM month_close
)
SELECT m.year,
       m.month,
       a.asset_class,
       m.ticker,
       m.monthly_return,
       CAST(RANK() OVER (PARTITION BY m.year, m.month, a.asset_class
                         ORDER BY m.monthly_return DESC) AS INT) AS rank
FROM monthly m
JOIN dim_assets a ON m.ticker = a.ticker
WHERE m.monthly_return IS NOT NULL
