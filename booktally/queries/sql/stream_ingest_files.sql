SELECT folder, filename, file_id, if(reason IS NULL, 'loaded', 'rejected') AS status,
    CASE WHEN reason IS NULL THEN f.trade_date END AS trade_date,
    CASE WHEN reason IS NULL THEN count(line_no) END AS position_rows,
    CASE WHEN reason IS NULL THEN coalesce(sum(pl), 0) END AS total_pnl
FROM files f LEFT JOIN file_lines USING (file_id)
GROUP BY folder, filename, file_id, reason, f.trade_date
