"""Writers: text files, rolling hourly files, message topics, hashes, tables."""
