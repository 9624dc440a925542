"""Hospital analytics on Apache Spark: tables, measures, monitoring, notes and readmission risk."""

__version__ = "0.1.0"
