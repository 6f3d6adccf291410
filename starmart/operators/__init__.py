"""DataFrame operators: quality checks, keys, dimensions, facts, audits and reports."""
