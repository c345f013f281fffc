"""Jobs over a folder of Parquet tables, and the rebuild / serving runs."""
