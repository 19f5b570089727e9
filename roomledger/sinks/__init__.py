"""Output sinks: JSON and XML documents, and delivery files for repair."""
