"""Logical plans of the pipeline: cleaning, marts, rankings, reports, snapshots."""
