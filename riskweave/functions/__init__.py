"""SQL expression builders for calendar fields, bin lookups, safe statistics and constants."""
