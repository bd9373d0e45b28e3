SELECT r.*, left(new_industry, 2) AS sector_code, left(new_industry, 4) AS bizsector_code,
    coalesce(s.group_label, 'Other') AS sector, coalesce(b.group_label, 'Other') AS bizsector
FROM revisions r
LEFT JOIN sector_labels s ON s.code = left(new_industry, 2)
LEFT JOIN bizsector_labels b ON b.code = left(new_industry, 4)
