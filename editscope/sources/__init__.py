"""Readers of the raw inputs: commit log, document store and catalog."""
