"""Reading, writing and publishing the stored tables."""
