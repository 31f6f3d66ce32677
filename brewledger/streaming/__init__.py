"""Streaming jobs that incrementally update tables as new files arrive in the raw tables.

Each job processes all available files and returns its output table. Rerunning it with the same `output_dir` resumes
from the checkpoint. Late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries.
"""
