"""Readers for input files and writers for exports."""
