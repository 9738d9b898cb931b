"""tablelens: table profiling on Spark.

Every operator takes a DataFrame and returns a small, tidy DataFrame (statistics,
chart data, findings).  The work is expressed with the DataFrame API so that Spark
plans the scans, partial aggregations and shuffles; nothing collects table rows
onto the Spark driver.
"""

__version__ = "0.1.0"
