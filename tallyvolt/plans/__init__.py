"""Pipeline jobs. Each composes operators and writes its result to storage."""
