WITH
calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT trade_date FROM positions)
),
outcomes AS (
    SELECT simulation, delay_days, round(coalesce(sum(exposure * move), 0), 6) AS delayed_pnl,
        coalesce(sum(abs(exposure)) FILTER (move IS NOT NULL), 0)
            / nullif(sum(abs(exposure)), 0) * 100 AS covered_pct
    FROM (
        SELECT *, unnest([0, 1, 2, 5, 10]) AS delay_days
        FROM symbol_exposures JOIN calendar USING (trade_date)
    ) e
    LEFT JOIN (FROM symbol_moves JOIN calendar USING (trade_date)) m
        ON m.rsymbol = e.rsymbol AND m.day_no = e.day_no + delay_days + 1
    GROUP BY ALL
)
SELECT simulation, delay_days, delayed_pnl,
    delayed_pnl - first(delayed_pnl) OVER (PARTITION BY simulation ORDER BY delay_days)
        AS pnl_change,
    covered_pct
FROM outcomes
