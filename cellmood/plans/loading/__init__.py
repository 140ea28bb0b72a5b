"""Data ingestion: the initial load of the exports and incremental loads of later deliveries."""
