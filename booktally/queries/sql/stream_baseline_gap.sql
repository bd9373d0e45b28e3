SELECT comparison_id, l.simulation, own.trade_date, baseline, own.total_pnl,
    base.total_pnl AS baseline_pnl, own.total_pnl - base.total_pnl AS pnl_gap
FROM (
    SELECT *, arg_min(simulation, list_order) OVER (PARTITION BY comparison_id) AS baseline
    FROM listed
) l
JOIN day_totals own ON own.simulation = l.simulation
JOIN day_totals base ON base.simulation = baseline AND base.trade_date = own.trade_date
WHERE l.simulation <> baseline
