"""Data stores that jobs read from and write to: relational tables, document collections and managed folders."""
