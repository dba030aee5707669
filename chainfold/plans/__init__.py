"""The answers: each is a lazy function from typed DataFrames to a DataFrame, with a
``run_<name>(spark, data_dir)`` companion that reads the export tables under ``data_dir``."""
