"""Reading landed feeds and writing the stored tables."""
