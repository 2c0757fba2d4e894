"""barlens: daily stock-market bar analytics on Spark.

Readers turn raw bar files into typed DataFrames, operators are pure
``DataFrame -> DataFrame`` functions, sinks publish or export results and
``barlens.plans`` wires them into named jobs that read a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
