"""Spark jobs for customer-support messages: land, curate, label, train, score and report.

Subpackages: `functions` (Column expressions), `operators` (DataFrame to
DataFrame building blocks), `sources` (reading, writing and landing tables),
`plans` (jobs of a session and a tables folder) and `streaming` (the same
work as Structured Streaming queries).
"""
