WITH
yearly AS (
    SELECT comparison_id, simulation, list_order, first_member, year(trade_date) AS y, sector,
        coalesce(sum(pl), 0) AS pnl
    FROM members JOIN matched USING (simulation) GROUP BY ALL
),
chosen AS (
    FROM yearly QUALIFY row_number()
        OVER (PARTITION BY comparison_id, y, sector ORDER BY pnl DESC, list_order) = 1
)
SELECT c.comparison_id, n.y::INT AS trade_year, c.sector, c.simulation AS chosen_simulation,
    c.pnl AS prior_pnl,
    sum(if(n.sector = c.sector AND n.simulation = c.simulation, n.pnl, 0)) AS blend_pnl,
    sum(if(n.sector = c.sector AND n.simulation = c.first_member, n.pnl, 0)) AS baseline_pnl
FROM chosen c JOIN yearly n ON n.comparison_id = c.comparison_id AND n.y = c.y + 1
GROUP BY ALL
