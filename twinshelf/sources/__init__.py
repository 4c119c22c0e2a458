"""Data sources and storage: Parquet tables, CSV deliveries and versioned outputs."""
