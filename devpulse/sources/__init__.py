"""Table readers, topic sources and the stores the jobs write."""
