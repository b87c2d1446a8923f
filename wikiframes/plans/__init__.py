"""End-to-end ETL jobs that are safe to interrupt and rerun."""
