"""Readers that parse landed responses and archived records into typed rows."""
