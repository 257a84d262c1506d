"""Reading the source extracts and writing tables and answers."""
