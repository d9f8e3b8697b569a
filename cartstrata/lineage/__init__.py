"""Intermediate results between the source exports and the mart, for debugging unexpected metrics.

They call the same functions as the pipeline jobs, so they match what a refresh computes.
"""
