"""Readers and writers for trip data sources and sinks."""
