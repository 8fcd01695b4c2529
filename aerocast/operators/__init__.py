"""DataFrame-to-DataFrame operators of the warehouse: ledger, staging, dimensions, fact,
comparison analytics, index analytics, data-quality checks and catalogue analytics."""
