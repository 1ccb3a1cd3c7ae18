"""Analytics on the loaded totals: tax reports, approximate aggregates and audit models."""
