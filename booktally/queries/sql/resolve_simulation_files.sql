SELECT simulation, filename, file_id, versions, trade_date, used_fallback FROM owned_files
