"""Pipeline jobs that compose operators and sources, from ingestion to publishing the ranked list."""
