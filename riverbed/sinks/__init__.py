"""Writers: text files, database tables and key-value hashes."""
