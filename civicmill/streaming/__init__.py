"""Structured Streaming jobs that consume the request change feed.

Versions may be late, duplicated or out of order and must not be lost as a result, so the jobs use no
watermarks. Writes are idempotent when a micro-batch is replayed, so a job can be stopped at any
point and resumed from its checkpoint.

Long-running jobs should pass ``"published_at"`` as the as-of time. This validates each version
against its own publication time, whereas a fixed time would soon flag every new request as future-dated.
"""
