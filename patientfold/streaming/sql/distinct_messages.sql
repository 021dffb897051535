SELECT DISTINCT * FROM extract_updates
