"""Reusable DataFrame operators shared by the warehouse jobs."""
