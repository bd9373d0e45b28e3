WITH
winners AS (
    SELECT symbol, new_industry
    FROM revisions JOIN industry_files USING (file_id) WHERE symbol IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY symbol ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1
),
revised AS (
    SELECT symbol, new_industry FROM industry ANTI JOIN winners USING (symbol)
    UNION ALL FROM winners
),
labelled AS (
    SELECT symbol, v.group_level, coalesce(l.group_label, 'Other') AS group_label
    FROM revised CROSS JOIN levels v
    LEFT JOIN industry_labels l
        ON l.group_level = v.group_level AND l.code = left(new_industry, digits)
)
SELECT simulation, group_level, group_label,
    count(*) AS stored_rows, coalesce(sum(pl), 0) AS total_pnl
FROM loaded JOIN labelled ON rsymbol = symbol GROUP BY ALL
