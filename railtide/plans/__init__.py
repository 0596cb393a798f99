"""Jobs and queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

All other parameters are keyword-only. Jobs that write output also take ``output_dir``; see ``Warehouse``.
"""
