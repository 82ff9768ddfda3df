"""Readers and writers for export directories, the warehouse, landed feed pages, JSON files and the outbox."""
