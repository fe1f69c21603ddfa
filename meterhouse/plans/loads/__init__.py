"""Jobs that ingest files and load, correct and export the warehouse layers."""
