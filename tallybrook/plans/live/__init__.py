"""Mortality statistics as a stream of JSON messages."""
