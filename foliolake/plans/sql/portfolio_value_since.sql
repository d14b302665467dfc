-- Example parameterised report: open positions and market value per portfolio
-- on days from a given year on.
SELECT p.portfolio_name,
       COUNT(*)            AS position_days,
       SUM(h.market_value) AS market_value
FROM fact_portfolio_holdings h
JOIN dim_portfolios p ON h.portfolio_key = p.portfolio_key
JOIN dim_dates d ON h.date_key = d.date_key
WHERE d.year >= :since_year
GROUP BY p.portfolio_name
