"""Shared utilities for corpus operators: text batching, hashing and intermediate tables."""
