"""Inputs and outputs: stored tables, delivered feed files and versioned writes."""
