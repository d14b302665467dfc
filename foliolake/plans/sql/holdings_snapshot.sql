-- Open positions on the last date of the calendar, largest value first.
SELECT p.portfolio_name, a.ticker, a.name, h.quantity,
       round(h.cost_basis, 2) AS cost_basis, round(h.market_value, 2) AS market_value
FROM fact_portfolio_holdings h
JOIN dim_portfolios p ON p.portfolio_key = h.portfolio_key
JOIN dim_assets a ON a.asset_key = h.asset_key
WHERE h.date_key = (SELECT max(date_key) FROM dim_dates)
ORDER BY h.market_value DESC
