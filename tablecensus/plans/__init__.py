"""Multi-table plans: the catalog over a spec list, staging it as JSON,
exports for metadata tools, batched and appending runs, and typed loads."""
