WITH
winners AS (
    SELECT symbol, new_industry
    FROM revisions JOIN industry_files USING (file_id) WHERE symbol IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY symbol ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1
),
mappings AS (
    SELECT symbol, new_industry, false AS is_new FROM industry
    UNION ALL SELECT symbol, new_industry, true FROM industry ANTI JOIN winners USING (symbol)
    UNION ALL SELECT *, true FROM winners
),
labelled AS (
    SELECT symbol, is_new, v.group_level, coalesce(l.group_label, 'Other') AS group_label
    FROM mappings CROSS JOIN levels v
    LEFT JOIN industry_labels l
        ON l.group_level = v.group_level AND l.code = left(new_industry, digits)
)
SELECT simulation, group_level, group_label,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
    coalesce(sum(pl) FILTER (NOT is_new), 0) AS old_pnl,
    coalesce(sum(pl) FILTER (is_new), 0) AS new_pnl
FROM clean JOIN labelled ON rsymbol = symbol GROUP BY ALL
