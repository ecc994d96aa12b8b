"""Reading inputs: the shop's Parquet tables, text files as numbered lines,
and the CSV landing files with their typed loads and quarantine."""
