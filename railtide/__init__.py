"""Timetables, live departure boards and delay prediction for a rail network, on PySpark."""

__version__ = "0.1.0"
