"""Writers: keyed Parquet tables, text reports and extracts, versioned publishes."""
