"""Structured Streaming forms of the jobs.

Each function starts a query with a checkpoint folder, so a stopped job resumes
where it left off: sources replay only uncommitted input, state stores hold
running totals, and sinks are written idempotently per batch id.
"""
