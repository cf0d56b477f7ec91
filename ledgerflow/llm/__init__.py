"""Preparing text corpora for training language models: scoring, deduplication, scans and mixing."""
