"""Continuously maintained views over arriving extracts."""
