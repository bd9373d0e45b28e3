SELECT simulation, group_level, group_label, trade_date, total_pnl, total_exposure, position_rows,
    pnl_pct
FROM group_days
