"""Readers with declared schemas, bill cleaning, file round trips and shared storage."""
