"""Customer retention analytics for an online shop, built on PySpark.

``plans`` and ``streaming`` contain the runnable jobs. They read and write through ``sources`` and
are composed from ``operators`` (DataFrame transformations), ``models`` (Spark ML) and ``functions``
(column expressions).
"""

__version__ = "0.1.0"
