"""Set-based operators that take tables of requests or changes and return DataFrames."""
