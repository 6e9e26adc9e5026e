"""Whole feature builds composed from operators into single lazy plans."""
