"""Data profiling for the raw exports."""
