"""portlake: port-traffic analytics on Spark.

Turns the yearly berthing and cargo feeds of Brazil's waterway transport agency into two
fact tables (``atracacao_fato`` and ``carga_fato``) and the reports built on them, as plain
DataFrame functions. The caller owns the SparkSession; every function takes and returns
DataFrames or paths, so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
