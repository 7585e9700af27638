"""Readers and writers: the tables with their schemas, raw export lines,
CSV exchange files and the Brand-partitioned lead table."""
