"""Word association over large text collections, as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (tables, raw import trees, sinks, SequenceFiles),
``plans`` (whole queries) and ``streaming``.  ``proxlex.jobs`` has one
ready-made job per query over a folder of tables.
"""

__version__ = "0.1.0"
