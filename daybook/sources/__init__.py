"""Readers and writers for stored tables and landed payloads."""
