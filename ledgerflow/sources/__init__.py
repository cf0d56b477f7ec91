"""Readers and writers for the ledger's tables, statement files and records."""
