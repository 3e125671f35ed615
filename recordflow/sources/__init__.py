"""Table reads, commits and the shared workspace for intermediate results."""
