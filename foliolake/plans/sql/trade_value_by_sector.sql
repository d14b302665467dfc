-- Traded amount and trade count by sector, year and side (a join across the
-- trade fact and two dimensions).  Every side value is its own group.
SELECT a.sector,
       d.year,
       t.transaction_type,
       COUNT(*)            AS trades,
       SUM(t.quantity)     AS quantity,
       SUM(t.total_amount) AS amount
FROM fact_transactions t
JOIN dim_assets a ON t.asset_key = a.asset_key
JOIN dim_dates d ON t.date_key = d.date_key
GROUP BY a.sector, d.year, t.transaction_type
