SELECT comparison_id,
    unnest(['pnl_diff_', 'pnl_pct_diff_']) || simulation || '_vs_' || baseline AS metric,
    unnest([pnl_diff, pnl_pct_diff]) AS metric_value
FROM standings WHERE period = 'all' AND simulation <> baseline
