"""Readers for tables and the raw files submitted by funds, and writers for job outputs."""
