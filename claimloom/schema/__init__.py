"""Schema definitions for feed layouts, tables, code maps and releases."""
