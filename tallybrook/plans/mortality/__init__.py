"""Batch mortality statistics: cases and population by country, year, sex and age band."""
