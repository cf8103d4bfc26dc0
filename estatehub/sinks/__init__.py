"""Sinks for keyed tables, message topics and relational databases."""
