"""Readers and writers: stored extracts, raw tab-separated lines, staging
zones, published snapshots and run records."""
