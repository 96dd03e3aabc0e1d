"""Service definitions, entity tables, daily jobs, backfills and reports."""
