WITH
lots AS (SELECT DISTINCT simulation, trade_date, rsymbol, quantity, mark, cmark, pl FROM clean),
multi_lots AS (
    SELECT simulation FROM lots WHERE rsymbol IS NOT NULL
    GROUP BY simulation, trade_date, rsymbol HAVING count(*) > 1
),
reloads AS (
    SELECT simulation FROM positions
    GROUP BY simulation, trade_date HAVING count(DISTINCT received_at) > 1
)
SELECT simulation, count(*) AS position_rows, count(*) - count(rsymbol) AS null_symbol_rows,
    count(*) - count(pl) AS null_pl_rows, count(*) - count(mark * quantity) AS no_exposure_rows,
    count(*) FILTER (nth > 1) AS repeated_rows, coalesce(sum(pl) FILTER (nth > 1), 0) AS repeated_pnl,
    (SELECT count(*) FROM multi_lots m WHERE m.simulation = c.simulation) AS multi_lot_keys,
    (SELECT count(*) FROM reloads r WHERE r.simulation = c.simulation) AS reloaded_days
FROM (
    SELECT *, row_number()
        OVER (PARTITION BY simulation, trade_date, rsymbol, quantity, mark, cmark, pl) AS nth
    FROM clean
) c
GROUP BY simulation
