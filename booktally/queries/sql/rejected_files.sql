SELECT file_id, folder, filename, reason FROM files WHERE reason IS NOT NULL
