"""Coordinates, postal areas and geographic access to care."""
