"""I/O for raw exports, stored tables, scratch space and the SQL catalog."""
