"""Readers that load inputs with their declared schemas and conform them."""
