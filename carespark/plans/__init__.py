"""Plan helpers and the table-to-result jobs."""
