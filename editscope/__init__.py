"""editscope: edit-history analytics for versioned RDF documents on Apache Spark.

The library turns an exported commit log and a content-addressed document store
into a queryable history of triples over time, measures what every save added and
removed, groups saves into work sessions and campaigns, and reports effort per
model and per cohort.  Every step is a DataFrame transformation; only the modules
in :mod:`editscope.sources` and the sinks read or write files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
