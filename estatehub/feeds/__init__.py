"""Feed definitions for each destination system, and the jobs that publish them."""
