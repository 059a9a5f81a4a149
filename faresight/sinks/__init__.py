"""Writers: replaced, appended, window-rewritten and upserted Parquet tables; JDBC."""
