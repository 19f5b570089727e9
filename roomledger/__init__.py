"""Student housing records on Spark: validated, idempotent loads, room reports and exports."""

__version__ = "0.2.0"
