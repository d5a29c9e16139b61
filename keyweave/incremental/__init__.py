"""Materialized results that are updated incrementally, one batch at a time.

Each class exposes ``apply(batch, batch_id)`` and ``read()``. ``apply`` is idempotent per batch id,
even after a partial failure, so it works for both scheduled batch jobs and streaming.
"""
