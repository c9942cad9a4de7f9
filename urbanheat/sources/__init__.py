"""Readers of the input tables and report files, sinks for results."""
