"""Table readers and writers for files, databases and the warehouse."""
