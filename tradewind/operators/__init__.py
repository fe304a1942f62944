"""Distributed building blocks: global ranking and running totals,
integrity checks, sketches, sampling, graph components and models."""
