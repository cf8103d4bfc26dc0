"""Outbound message delivery: routing, request formatting, sending and outcome tracking."""
