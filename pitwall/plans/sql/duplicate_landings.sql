SELECT file_path, min(file_path) OVER (PARTITION BY body) AS duplicate_of,
       count(*) OVER (PARTITION BY body) AS copies
FROM landing_files
QUALIFY count(*) OVER (PARTITION BY body) > 1
