"""Read-only audits that detect existing or potential problems at each pipeline stage."""
