"""Pipelines that compose the operators into tables and jobs."""
