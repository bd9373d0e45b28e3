-- The terms that the other files use. Everything is written the direct way, with repeated rows
-- and all pairs, so that it checks the shortcuts which the Spark code takes.
WITH
clean AS (
    SELECT * REPLACE (
        if(isnan(quantity), NULL, quantity) AS quantity, if(isnan(mark), NULL, mark) AS mark,
        if(isnan(cmark), NULL, cmark) AS cmark, if(isnan(pl), NULL, pl) AS pl
    )
    FROM positions
),
levels AS (FROM (VALUES ('sector', 2), ('bizsector', 4)) AS t(group_level, digits)),
sector_labels AS (SELECT code, group_label FROM industry_labels WHERE group_level = 'sector'),
bizsector_labels AS (SELECT code, group_label FROM industry_labels WHERE group_level = 'bizsector'),
classified AS (
    SELECT i.*, left(new_industry, 2) AS sector_code, left(new_industry, 4) AS bizsector_code,
        coalesce(s.group_label, 'Other') AS sector, coalesce(b.group_label, 'Other') AS bizsector
    FROM industry i
    LEFT JOIN sector_labels s ON s.code = left(new_industry, 2)
    LEFT JOIN bizsector_labels b ON b.code = left(new_industry, 4)
),
enriched AS (
    SELECT *, mark * quantity AS exposure FROM clean LEFT JOIN classified ON rsymbol = symbol
),
matched AS (FROM enriched WHERE symbol IS NOT NULL),
at_levels AS (
    SELECT e.*, group_level, if(group_level = 'sector', sector, bizsector) AS group_label
    FROM enriched e, levels
),
grouped AS (FROM at_levels WHERE symbol IS NOT NULL),
symbol_stats AS (
    SELECT simulation, rsymbol, coalesce(sum(pl), 0) AS total_pnl, avg(quantity) AS avg_quantity,
        avg(mark) AS avg_mark, min(sector) AS sector
    FROM enriched WHERE rsymbol IS NOT NULL GROUP BY ALL
),
book_days AS (
    SELECT *, row_number() OVER days AS day_no, lag(trade_date) OVER days AS previous_date,
        lead(trade_date) OVER days IS NULL AS is_last
    FROM (SELECT DISTINCT simulation, trade_date FROM positions)
    WINDOW days AS (PARTITION BY simulation ORDER BY trade_date)
),
holdings AS (
    SELECT simulation, trade_date, rsymbol, sum(quantity) AS net, coalesce(sum(pl), 0) AS pnl
    FROM clean WHERE rsymbol IS NOT NULL GROUP BY ALL HAVING net <> 0
),
symbol_exposures AS (
    SELECT simulation, trade_date, rsymbol,
        coalesce(sum(mark * quantity) FILTER (rsymbol IS NOT NULL), 0) AS exposure
    FROM clean GROUP BY ALL
),
symbol_moves AS (
    SELECT rsymbol, trade_date,
        greatest(-0.2, least(0.2, quantile_disc(mark / cmark - 1, 0.5))) AS move
    FROM clean WHERE rsymbol IS NOT NULL AND mark > 0 AND cmark > 0 GROUP BY ALL
),

-- Daily series. A period is 'all' or a calendar year.
group_days AS (
    SELECT simulation, group_level, group_label, trade_date, coalesce(sum(pl), 0) AS total_pnl,
        coalesce(sum(quantity), 0) AS quantity, count(DISTINCT rsymbol) AS symbol_count,
        avg(mark) AS avg_mark, avg(cmark) AS avg_cmark,
        coalesce(sum(exposure), 0) AS total_exposure,
        coalesce(coalesce(sum(pl), 0) / abs(nullif(sum(exposure), 0)) * 100, 0) AS pnl_pct,
        coalesce(sum(abs(exposure)), 0) AS gross_exposure, count(*) AS position_rows
    FROM grouped GROUP BY ALL
),
group_stats AS (
    SELECT simulation, period, group_level, group_label, count(*) AS trading_days,
        sum(d.total_pnl) AS total_pnl, avg(symbol_count) AS avg_symbol_count,
        avg(total_exposure) AS avg_exposure,
        stddev_samp(d.total_pnl) * (min(d.total_pnl) < max(d.total_pnl))::INT AS pnl_std,
        coalesce(sqrt(252) * avg(d.total_pnl) / nullif(pnl_std, 0), 0) AS sharpe_ratio
    FROM (SELECT *, unnest(['all', year(trade_date)::TEXT]) AS period FROM group_days) d
    GROUP BY simulation, period, group_level, group_label
),
day_totals AS (
    SELECT simulation, trade_date, coalesce(sum(pl), 0) AS total_pnl
    FROM clean JOIN industry ON rsymbol = symbol GROUP BY ALL
),
period_days AS (SELECT *, unnest(['all', year(trade_date)::TEXT]) AS period FROM day_totals),
drawdowns AS (
    SELECT *, cumulative_pnl - running_max AS drawdown,
        coalesce(drawdown / nullif(running_max, 0) * 100, 0) + 0 AS drawdown_pct
    FROM (
        SELECT *, max(cumulative_pnl)
            OVER (PARTITION BY simulation, period ORDER BY trade_date) AS running_max
        FROM (
            SELECT *, sum(total_pnl)
                OVER (PARTITION BY simulation, period ORDER BY trade_date) AS cumulative_pnl
            FROM period_days
        )
    )
),
metrics AS (
    SELECT simulation, period, count(*) AS trading_days, sum(d.total_pnl) AS total_pnl,
        avg(d.total_pnl) AS avg_daily_return,
        stddev_samp(d.total_pnl) * (min(d.total_pnl) < max(d.total_pnl))::INT AS volatility,
        if(volatility = 0, 0, avg_daily_return / volatility) AS sharpe_ratio,
        min(drawdown) AS max_drawdown, avg((d.total_pnl > 0)::INT) * 100 AS win_rate
    FROM drawdowns d GROUP BY simulation, period
),
extreme_days AS (
    SELECT simulation, avg(total_pnl) AS avg_daily_pnl,
        first(trade_date ORDER BY total_pnl DESC, trade_date) AS best_day,
        max(total_pnl) AS best_day_pnl,
        first(trade_date ORDER BY total_pnl, trade_date) AS worst_day,
        min(total_pnl) AS worst_day_pnl, min(drawdown) AS max_drawdown,
        first(trade_date ORDER BY drawdown, trade_date) AS max_drawdown_date,
        min(drawdown_pct) AS max_drawdown_pct
    FROM drawdowns WHERE period = 'all' GROUP BY ALL
),
filled_series AS (
    SELECT simulation, trade_date, coalesce(total_pnl, 0) AS pnl
    FROM (SELECT DISTINCT simulation FROM day_totals)
    CROSS JOIN (SELECT DISTINCT trade_date FROM day_totals)
    LEFT JOIN day_totals USING (simulation, trade_date)
),
links AS (
    SELECT a.simulation AS simulation_a, b.simulation AS simulation_b,
        corr(a.pnl, b.pnl) AS correlation
    FROM filled_series a JOIN filled_series b USING (trade_date)
    WHERE a.simulation <> b.simulation GROUP BY ALL
    HAVING correlation > 0.7 AND min(a.pnl) < max(a.pnl) AND min(b.pnl) < max(b.pnl)
),

-- Comparisons.
listed AS (
    SELECT comparison_id, simulation, min(list_order) AS list_order FROM comparisons GROUP BY ALL
),
members AS (
    SELECT *, arg_min(simulation, list_order) OVER (PARTITION BY comparison_id) AS first_member
    FROM listed WHERE simulation IN (SELECT simulation FROM day_totals)
    QUALIFY count(*) OVER (PARTITION BY comparison_id) >= 2
),
standings AS (
    SELECT comparison_id, list_order, m.*, first(simulation) OVER list AS baseline,
        CASE WHEN row_number() OVER list > 1 THEN total_pnl - first(total_pnl) OVER list END
            AS pnl_diff,
        pnl_diff / abs(nullif(first(total_pnl) OVER list, 0)) * 100 AS pnl_pct_diff,
        count(*) OVER (PARTITION BY comparison_id, period) AS members_present
    FROM members JOIN metrics m USING (simulation)
    WINDOW list AS (PARTITION BY comparison_id, period ORDER BY list_order)
),
selection AS (
    SELECT comparison_id, period, members_present,
        first(simulation ORDER BY total_pnl DESC, list_order) AS best_simulation,
        max(total_pnl) AS best_pnl,
        first(simulation ORDER BY total_pnl, list_order) AS worst_simulation,
        min(total_pnl) AS worst_pnl, max(total_pnl) - min(total_pnl) AS pnl_range,
        avg(total_pnl) AS avg_pnl,
        first(simulation ORDER BY round(sharpe_ratio, 6) DESC, list_order)
            FILTER (trading_days > 1) AS sharpe_leader,
        first(simulation ORDER BY round(volatility, 6), list_order)
            FILTER (trading_days > 1) AS steadiest
    FROM standings GROUP BY ALL
),
member_days AS (
    SELECT comparison_id, period, simulation, list_order, trade_date, d.total_pnl,
        count(*) OVER (PARTITION BY comparison_id, period, trade_date) = members_present
            AS is_common
    FROM standings JOIN period_days d USING (simulation, period)
),
correlations AS (
    SELECT *, simulation_a || '_vs_' || simulation_b AS pair_label,
        CASE WHEN round(correlation, 9) > 0.7 THEN 'Strong positive'
            WHEN round(correlation, 9) > 0.3 THEN 'Moderate positive'
            WHEN round(correlation, 9) > -0.3 THEN 'Weak'
            WHEN round(correlation, 9) > -0.7 THEN 'Moderate negative'
            WHEN correlation IS NOT NULL THEN 'Strong negative' END AS strength
    FROM (
        SELECT comparison_id, period, a.simulation AS simulation_a, b.simulation AS simulation_b,
            a.list_order AS order_a, b.list_order AS order_b, count(*) AS common_days,
            CASE WHEN min(a.total_pnl) < max(a.total_pnl) AND min(b.total_pnl) < max(b.total_pnl)
                THEN corr(a.total_pnl, b.total_pnl) END AS correlation
        FROM member_days a JOIN member_days b USING (comparison_id, period, trade_date)
        WHERE a.is_common AND a.list_order < b.list_order GROUP BY ALL HAVING count(*) >= 2
    )
),
cells AS (
    SELECT comparison_id, period, group_level, group_label, simulation, list_order,
        coalesce(g.total_pnl, 0) AS total_pnl, coalesce(g.sharpe_ratio, 0) AS sharpe_ratio
    FROM standings
    JOIN (
        SELECT DISTINCT comparison_id, period, group_level, group_label
        FROM members JOIN group_stats USING (simulation)
    ) USING (comparison_id, period)
    LEFT JOIN group_stats g USING (simulation, period, group_level, group_label)
),

-- Delivered files.
newest_files AS (
    SELECT *, count(*) OVER (PARTITION BY folder, filename) AS versions,
        regexp_extract(filename, '(?s)^ePos_(.+)_([0-9]{8})_EOD\.csv$', ['prefix', 'digits'])
            AS parts
    FROM position_files
    QUALIFY row_number()
        OVER (PARTITION BY folder, filename ORDER BY modified_at DESC, file_id DESC) = 1
),
text_lines AS (
    SELECT kind, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT kind, file_id, list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda l: l <> '') AS lines
        FROM (
            SELECT 'position' AS kind, file_id, csv_text FROM newest_files
            UNION ALL SELECT 'industry', file_id, csv_text FROM industry_files
        )
    )
),
csv_lines AS (
    SELECT *, first(fields) OVER (PARTITION BY kind, file_id ORDER BY line_no) AS header,
        len(fields) > len(header)
            OR NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_broken
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM text_lines
    )
),
text_states AS (
    SELECT kind, file_id, bool_or(is_broken) AS is_malformed FROM csv_lines GROUP BY ALL
),
files AS (
    SELECT f.* EXCLUDE (parts), nullif(parts.prefix, '') AS prefix,
        CASE WHEN parts.digits >= '0001' THEN try_strptime(parts.digits, '%Y%m%d')::DATE END
            AS trade_date,
        CASE WHEN prefix IS NULL THEN 'bad_name' WHEN trade_date IS NULL THEN 'bad_date'
            WHEN csv_text IS NULL THEN 'unreadable' WHEN is_malformed IS NULL THEN 'empty'
            WHEN is_malformed THEN 'malformed' END AS reason
    FROM newest_files f LEFT JOIN text_states s ON s.kind = 'position' AND s.file_id = f.file_id
),
file_lines AS (
    SELECT * EXCLUDE (numbers), numbers[1] AS quantity, numbers[2] AS mark, numbers[3] AS cmark,
        numbers[4] AS pl
    FROM (
        SELECT file_id, line_no, header, fields, fields[list_position(header, 'RSymbol')] AS rsymbol,
            list_transform(
                list_transform(['Quantity', 'Mark', 'CMark', 'pl'],
                    lambda n: fields[list_position(header, n)]),
                lambda v: CASE
                    WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(trim(v) AS DOUBLE))
                    THEN try_cast(trim(v) AS DOUBLE) END) AS numbers
        FROM csv_lines JOIN files USING (file_id)
        WHERE kind = 'position' AND reason IS NULL AND line_no > 0
    )
),
owned_files AS (
    SELECT simulation, f.*, prefix <> simulation AS used_fallback
    FROM simulations s
    JOIN files f ON f.folder = s.folder AND (prefix = simulation OR prefix = fallback_prefix)
    QUALIFY used_fallback = bool_and(used_fallback) OVER (PARTITION BY simulation)
),
delivered_days AS (SELECT simulation, trade_date FROM owned_files WHERE reason IS NULL),
loaded AS (
    SELECT simulation, trade_date, filename, l.* FROM owned_files JOIN file_lines l USING (file_id)
),
merged_history AS (
    SELECT simulation, trade_date, rsymbol, pl
    FROM clean ANTI JOIN delivered_days USING (simulation, trade_date)
    UNION ALL SELECT simulation, trade_date, rsymbol, pl FROM loaded
),
revisions AS (
    SELECT file_id, line_no::INT AS line_no, fields[list_position(header, 'symbol')] AS symbol,
        fields[list_position(header, 'origIndustry')] AS orig_industry,
        fields[list_position(header, 'newIndustry')] AS new_industry
    FROM csv_lines JOIN text_states USING (kind, file_id)
    WHERE kind = 'industry' AND NOT is_malformed AND line_no > 0
)
