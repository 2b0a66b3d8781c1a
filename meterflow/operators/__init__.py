"""Reusable DataFrame -> DataFrame operators. They stay lazy and never write."""
