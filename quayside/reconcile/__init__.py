"""Source-to-target reconciliation, from aggregate totals to row-level diffs."""
