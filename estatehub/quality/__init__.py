"""Constraint checks, golden files and parity with the legacy hub."""
