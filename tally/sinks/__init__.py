"""Writers: files (CSV, Parquet, JSON, run-stamped snapshots), warehouse tables
and views in the session catalog, and JDBC database tables."""
