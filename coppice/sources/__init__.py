"""Readers and writers for CSV folders, input tables, versioned tables and saved models."""
