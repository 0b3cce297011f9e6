"""Readers, bronze landing, catalog registration and publishing."""
