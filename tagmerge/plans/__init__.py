"""Named jobs over a data folder of Parquet tables, one function per job."""
