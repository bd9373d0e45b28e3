SELECT simulation, trade_date,
    CASE WHEN has_file IS NULL THEN 'kept' WHEN o.n IS NULL THEN 'inserted' ELSE 'replaced' END
        AS change_type,
    coalesce(o.n, 0) AS old_rows, coalesce(m.n, 0) AS new_rows,
    coalesce(m.symbols, 0) AS symbols, coalesce(m.pnl, 0) AS total_pnl
FROM (SELECT simulation, trade_date, count(*) AS n FROM positions GROUP BY ALL) o
FULL JOIN (SELECT *, true AS has_file FROM delivered_days) USING (simulation, trade_date)
LEFT JOIN (
    SELECT simulation, trade_date, count(*) AS n, count(DISTINCT rsymbol) AS symbols, sum(pl) AS pnl
    FROM merged_history GROUP BY ALL
) m USING (simulation, trade_date)
