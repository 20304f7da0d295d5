"""Readers and writers: archives, slices, NDJSON corpora, pair files, stored tables and databases."""
