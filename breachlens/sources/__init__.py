"""Readers for the incident feeds and outside panels."""
