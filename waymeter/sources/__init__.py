"""Reading and writing tables: Parquet exports, table directories, stream feeds and databases."""
