"""Pipelines that span several layers: the end-to-end workflow and table publishing."""
