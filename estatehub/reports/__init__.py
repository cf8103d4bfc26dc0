"""Read-only queries and analyses over the hub's entities."""
