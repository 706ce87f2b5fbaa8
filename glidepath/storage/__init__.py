"""Storage layer for reading and writing the jobs' Parquet datasets."""
