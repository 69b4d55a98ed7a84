"""Reading and writing tables: Parquet, CSV, workbooks, validated feeds and job outputs."""
