SELECT *, gross_exposure / nullif(sum(gross_exposure) OVER (PARTITION BY simulation), 0) * 100
    AS exposure_pct
FROM (
    SELECT simulation, sector, trade_date AS as_of_date,
        coalesce(sum(abs(exposure)), 0) AS gross_exposure
    FROM enriched JOIN book_days USING (simulation, trade_date) WHERE is_last GROUP BY ALL
)
QUALIFY sector IS NOT NULL
