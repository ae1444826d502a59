"""Readers for files, landing folders, databases, documents and exported tables."""
