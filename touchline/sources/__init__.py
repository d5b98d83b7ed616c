"""Reading landed responses and raw tables, and writing tables and files."""
