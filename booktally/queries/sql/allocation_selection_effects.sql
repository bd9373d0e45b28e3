WITH
sectors AS (FROM group_days WHERE group_level = 'sector'),
shared AS (
    SELECT comparison_id, m.simulation, first_member AS baseline, a.trade_date
    FROM members m
    JOIN day_totals a ON a.simulation = m.simulation
    JOIN day_totals b ON b.simulation = first_member AND b.trade_date = a.trade_date
    WHERE m.simulation <> first_member
),
sides AS (
    SELECT d.*, group_label AS sector, 1 AS sign, total_pnl, gross_exposure
    FROM shared d JOIN sectors s ON s.simulation = d.simulation AND s.trade_date = d.trade_date
    UNION ALL SELECT d.*, group_label, -1, total_pnl, gross_exposure
    FROM shared d JOIN sectors s ON s.simulation = baseline AND s.trade_date = d.trade_date
),
days AS (
    SELECT comparison_id, simulation, sector, baseline, trade_date, sum(sign * total_pnl) AS gap,
        sum(sign * gross_exposure)
            * coalesce(max(total_pnl / nullif(gross_exposure, 0)) FILTER (sign < 0), 0) AS allocation
    FROM sides GROUP BY ALL
)
SELECT comparison_id, simulation, sector, baseline, round(sum(gap), 6) AS pnl_gap,
    round(sum(allocation), 6) AS allocation_effect,
    round(sum(gap) - sum(allocation), 6) AS selection_effect
FROM days GROUP BY ALL
