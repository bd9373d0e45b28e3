SELECT comparison_id, period::INT AS trade_year, members_present, best_simulation, worst_simulation,
    pnl_range, sharpe_leader, steadiest,
    best_simulation <> lag(best_simulation) OVER (PARTITION BY comparison_id ORDER BY period::INT)
        AS leader_changed
FROM selection WHERE period <> 'all'
