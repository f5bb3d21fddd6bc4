"""Jobs and reports. Each is a function that takes a SparkSession and a source directory and returns a DataFrame.

Those that also write tables accept an ``out_dir``, which defaults to a new subdirectory of the shared directory.
Where a result can be expressed in plain SQL, a DuckDB query file named after the function sits next to its module.
"""
