"""Spark jobs for a camera-alarm monitoring centre.

Raw alarms arrive as CSV exports and JSON requests. This package validates and stores them, sessionizes them
into events, detects anomalous camera behaviour, and reports on operators and prediction models.
"""

__version__ = "0.1.0"
