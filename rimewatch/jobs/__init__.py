"""Batch jobs that run the plans and write tables, exports and audit evidence."""
