"""Readers, loaders and sinks for raw inputs."""
