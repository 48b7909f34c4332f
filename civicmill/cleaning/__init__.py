"""Row-level cleaning of service requests and tax lots.

Cleaning preserves every row and raw value. Each field gets a cleaned column and, where validation
applies, a status column. The rules are stateless column expressions, so they work on both batch
and streaming DataFrames.
"""
