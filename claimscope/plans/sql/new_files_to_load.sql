-- new_files_to_load: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT file_path, target_table, byte_size, modified_at FROM landing_files l
WHERE NOT EXISTS (SELECT 1 FROM load_history h
                  WHERE h.file_name = l.file_path AND h.status IN ('LOADED', 'PARTIALLY_LOADED'))
