"""Readers and writers: input tables, CSV outputs, restartable stored tables, databases and search services."""
