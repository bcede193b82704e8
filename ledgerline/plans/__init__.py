"""Batch jobs composed from the operators, one per question asked of the data."""
