"""Order-feed ingestion, status history and sales reporting on PySpark."""

__version__ = "0.1.0"
