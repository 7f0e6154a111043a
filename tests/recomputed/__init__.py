"""Pandas reference implementations of the exact jobs, independent of the job code and its SQL.

Each public function is named after a job. It takes ``table``, a callable that loads an input table
or another job's output by name, and returns the job's expected rows.
"""
