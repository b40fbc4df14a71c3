"""Readers and writers: input tables, raw files, stored outputs, logs, registries and models."""
