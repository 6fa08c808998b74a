"""Batch jobs that combine operators and sinks and write to an output directory."""
