"""examflow: a PySpark engine for a medical-exam processing warehouse.

It lands raw extracts from two source systems, matches them into golden
entities, keeps slowly changing dimensions and facts, scores data quality,
and reports on bottlenecks, service levels and event lifecycles. Every job
is a DataFrame plan; Spark plans and runs it.
"""

__version__ = "0.1.0"
