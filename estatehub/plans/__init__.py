"""Pipeline orchestration: entity dependencies, the feed catalog and the end-to-end refresh."""
