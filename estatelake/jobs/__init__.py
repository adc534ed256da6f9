"""Runnable jobs: each reads the raw tables under a source folder, runs one
plan, stores its result where the job is a pipeline step, and returns the
result as a DataFrame."""
