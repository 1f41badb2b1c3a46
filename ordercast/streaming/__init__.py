"""Structured Streaming versions of the ingestion jobs.

Progress lives in checkpoints in the shared folder instead of high-water
marks, so a stream stopped at any point resumes without loss or double counting.
"""
