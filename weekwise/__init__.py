"""weekwise: weekly public-data analyses as Spark DataFrame plans.

Packages: ``sources`` (readers, writers, write-once stored tables),
``functions`` (Column helpers), ``operators`` (DataFrame steps), ``plans``
(the analytical queries, one module per data set) and ``streaming``
(Structured Streaming versions of the jobs).
"""

__version__ = "0.1.0"
