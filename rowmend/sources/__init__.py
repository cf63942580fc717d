"""Readers and writers for tables, table bundles and Excel workbooks."""
