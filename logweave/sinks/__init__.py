"""Writers: files and tables, a message topic, a search index, the console."""
