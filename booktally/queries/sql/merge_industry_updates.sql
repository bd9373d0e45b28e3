WITH winners AS (
    SELECT symbol, orig_industry, new_industry
    FROM revisions JOIN industry_files USING (file_id) WHERE symbol IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY symbol ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT symbol, orig_industry, new_industry, coalesce(s.group_label, 'Other') AS sector,
    coalesce(b.group_label, 'Other') AS bizsector, change_type
FROM (
    SELECT *, 'kept' AS change_type FROM industry ANTI JOIN winners USING (symbol)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN industry USING (symbol)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN industry USING (symbol)
)
LEFT JOIN sector_labels s ON s.code = left(new_industry, 2)
LEFT JOIN bizsector_labels b ON b.code = left(new_industry, 4)
