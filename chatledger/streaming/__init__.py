"""Structured Streaming jobs.

Events can arrive months late, so jobs only drop late data when configured to. Every job
resumes from its checkpoint, and replaying a micro-batch is idempotent.
"""
