"""Readers of the message log, its configuration and run history."""
