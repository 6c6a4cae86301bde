"""Record sources: stored tables, the broker and dump files."""
