"""Readers with declared schemas and the sinks the jobs publish to."""
