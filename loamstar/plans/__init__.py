"""Dimension and fact tables for the activity and catalogue star schemas."""
