"""Writers: Parquet with row caps, fixed file counts or dynamic partition overwrite, and delimited text."""
