"""Readers of line-oriented text inputs and writers of job outputs."""
