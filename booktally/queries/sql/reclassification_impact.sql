SELECT simulation, l.group_level, coalesce(o.group_label, 'Other') AS from_group,
    coalesce(n.group_label, 'Other') AS to_group, count(DISTINCT rsymbol) AS symbols,
    count(*) AS position_rows, coalesce(sum(pl), 0) AS moved_pnl
FROM matched CROSS JOIN levels l
LEFT JOIN industry_labels o ON o.group_level = l.group_level AND o.code = left(orig_industry, digits)
LEFT JOIN industry_labels n ON n.group_level = l.group_level AND n.code = left(new_industry, digits)
WHERE from_group <> to_group GROUP BY ALL
