"""I/O for Parquet tables, saved page files and the HTML tables they contain."""
