"""Readers and writers for text files, quarantined records, output directories and upsert tables."""
