"""Reading landed bars and the security master, and the Parquet table store."""
