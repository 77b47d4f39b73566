"""Health-insurance claims processing on Spark, from monthly feed files to patient and cost tables."""

__version__ = "0.1.0"
