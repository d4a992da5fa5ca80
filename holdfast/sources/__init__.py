"""Sources and sinks: Parquet tables, CSV tables, folders of workbooks and extracts, and tables that support upserts."""
