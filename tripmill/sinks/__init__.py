"""Writers for Parquet lakes, database tables, warehouse tables and tables updated in place."""
