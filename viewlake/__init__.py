"""Event ingestion, table maintenance and viewing analytics for a video service, on PySpark."""
