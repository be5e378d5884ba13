"""Batch jobs that read from stores, apply operators and write to stores. All are safe to rerun."""
