"""casemart: a PySpark engine for case-notification data marts.

It cleans raw notification rows, loads them into a star schema (calendar,
insert-only value dimensions with stable surrogate keys and unknown members,
and a fact table partitioned by year), checks the schema's integrity and
answers the dashboard questions either straight from the raw rows (the flat
path) or from the star.  Every step is a DataFrame transformation or a Spark
read or write, so it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
