"""Storage layer: Parquet tables, the message feed, the key-value store and saved models.

Existing files are never overwritten or deleted, so an interrupted job cannot destroy data
and readers never see a partially replaced table.
"""
