"""Cluster runtime utilities: shared folders, scratch tables, sizing and concurrent actions."""
