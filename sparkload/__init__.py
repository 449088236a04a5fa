"""sparkload: load, validate and summarise raw operational tables with Spark.

The package turns raw JSON, CSV and log text into typed DataFrames and answers
questions about order totals, hourly air quality, keyed employee loads and job
run history. Everything is expressed with the DataFrame API so that Catalyst
plans it and the work scales with the cluster.

Layout:
    functions/  column expressions (strict JSON, money, dates, text, geometry)
    sources/    readers and writers (parquet, CSV text, landing folders, JDBC, HTTP)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables
    streaming/  incremental versions of the jobs on Structured Streaming
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
