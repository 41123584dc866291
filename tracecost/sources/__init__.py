"""Readers for sessions, landing files, rate tables and earlier stages."""
