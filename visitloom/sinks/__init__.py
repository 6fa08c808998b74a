"""Writers for tables, CSV of any width and reports."""
