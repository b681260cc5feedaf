"""DataFrame-to-DataFrame operators: ingestion, reports, integrity, files, estimates."""
