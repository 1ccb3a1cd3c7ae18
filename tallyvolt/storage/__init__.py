"""Storage layer: Parquet tables with atomic commits, warehouse tables and scratch directories."""
