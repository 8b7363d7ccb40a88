"""Batch DataFrame transformations of the pipeline, layer by layer."""
