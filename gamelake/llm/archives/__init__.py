"""Web archive support: read and convert legacy ARC files, and read and write WARC files."""
