"""Composition of sources, operators and sinks into flows, components and incremental loads."""
