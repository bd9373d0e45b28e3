SELECT * EXCLUDE (period, members_present),
    coalesce(sharpe_leader <> best_simulation, false) AS leaders_differ
FROM selection WHERE period = 'all'
