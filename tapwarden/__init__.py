"""Network-flow intrusion detection on Apache Spark.

The packages build on each other in this order: ``functions`` (column expressions), ``sources``
(files, topics and stores), ``operators`` (DataFrame transformations), ``models``, ``streaming``,
``plans`` (complete jobs) and ``queries`` (jobs bound to a table directory).
"""

__version__ = "0.1.0"
