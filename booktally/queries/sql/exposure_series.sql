SELECT simulation, group_level, group_label, trade_date, total_exposure AS net_exposure,
    abs(total_exposure) AS abs_net_exposure, gross_exposure
FROM group_days
