"""End-to-end jobs over a folder of tables, each with a SQL statement of its
answer for checking."""
