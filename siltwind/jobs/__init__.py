"""Idempotent batch jobs that read their inputs and write their outputs to the data lake."""
