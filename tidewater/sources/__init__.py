"""Readers and writers for the raw inputs: envelopes, CSV lines, files, JDBC."""
