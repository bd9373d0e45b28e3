SELECT rsymbol, count(*) AS position_rows, count(DISTINCT simulation) AS simulation_count,
    coalesce(sum(pl), 0) AS total_pnl, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM enriched WHERE symbol IS NULL GROUP BY ALL
