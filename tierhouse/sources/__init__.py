"""Readers and writers for stored tables, file feeds and relational databases."""
