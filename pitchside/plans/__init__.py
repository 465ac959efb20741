"""Composite jobs: league reports, dated and partitioned writes, upserts and job entry points."""
