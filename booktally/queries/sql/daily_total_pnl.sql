SELECT *, if(total_pnl >= 0, 'gain', 'loss') AS day_type,
    if(total_pnl >= 0, total_pnl, 0) AS gain_pnl, if(total_pnl < 0, total_pnl, 0) AS loss_pnl
FROM day_totals
