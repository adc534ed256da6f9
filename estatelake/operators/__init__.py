"""Relational operators the jobs compose: copy handling, ranking, trimming."""
