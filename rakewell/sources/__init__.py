"""Readers and writers. Schemas are always declared, never inferred."""
