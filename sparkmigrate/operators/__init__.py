"""DataFrame-in, DataFrame-out operators of the migration: extraction, rules, workflow repair,
metadata editing, reconciliation with the target catalog and the infrastructure merge."""
