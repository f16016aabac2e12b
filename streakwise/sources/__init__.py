"""Sources: extracts of the store database, till files, delimited files and tables."""
