"""DataFrame → DataFrame building blocks of the ingest flows."""
