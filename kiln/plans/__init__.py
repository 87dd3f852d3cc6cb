"""End-to-end jobs: one function per query over a folder of Parquet tables, plus file-based jobs."""
