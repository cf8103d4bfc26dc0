"""Ingestion of landed webhooks, polls, change logs and exports into keyed staging tables."""
