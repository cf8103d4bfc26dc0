"""Structured Streaming jobs that incrementally update state and feeds as input arrives."""
