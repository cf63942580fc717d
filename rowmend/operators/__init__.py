"""Data quality checks and repairs as DataFrame transformations. All operators treat NaN as missing."""
