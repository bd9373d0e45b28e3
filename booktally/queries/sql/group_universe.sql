SELECT DISTINCT comparison_id, group_level, group_label FROM members JOIN grouped USING (simulation)
