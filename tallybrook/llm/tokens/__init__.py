"""Tokenization: encoding and decoding texts, packing sequences and writing token files."""
