WITH
marked AS (FROM clean WHERE rsymbol IS NOT NULL AND mark IS NOT NULL),
consensus AS (
    SELECT rsymbol, trade_date, first(mark ORDER BY n DESC, mark) AS consensus_mark
    FROM (SELECT rsymbol, trade_date, mark, count(*) AS n FROM marked GROUP BY ALL)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT rsymbol, trade_date, consensus_mark, min(mark) AS min_mark, max(mark) AS max_mark,
    count(*) AS marked_rows, count(*) FILTER (mark <> consensus_mark) AS off_rows,
    count(DISTINCT simulation) FILTER (mark <> consensus_mark) AS off_simulations
FROM marked JOIN consensus USING (rsymbol, trade_date) GROUP BY ALL
