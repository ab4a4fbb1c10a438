-- list_landing_files: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT file_path, byte_size, modified_at FROM landing_files
WHERE starts_with(file_path, 'landing/2026-02/') ORDER BY file_path
