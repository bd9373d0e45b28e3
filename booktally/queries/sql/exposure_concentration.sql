WITH books AS (
    SELECT simulation, group_level, group_label, trade_date AS as_of_date,
        coalesce(sum(abs(exposure)), 0) AS gross_exposure
    FROM at_levels JOIN book_days USING (simulation, trade_date) WHERE is_last GROUP BY ALL
)
SELECT *, gross_exposure / nullif(sum(gross_exposure) OVER book, 0) * 100 AS exposure_pct,
    row_number() OVER (book ORDER BY group_label IS NULL, gross_exposure DESC, group_label)::INT
        AS exposure_rank
FROM books
WINDOW book AS (PARTITION BY simulation, group_level)
QUALIFY group_label IS NOT NULL
