"""Batch operators; stateless ones also run on streaming DataFrames."""
