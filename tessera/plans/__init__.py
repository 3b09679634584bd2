"""End-to-end jobs that read named tables from a folder and return DataFrames."""
