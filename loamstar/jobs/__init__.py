"""ETL jobs that load the application tables into the warehouse."""
