"""Pure DataFrame transformations that type, clean and merge shared entities across systems."""
