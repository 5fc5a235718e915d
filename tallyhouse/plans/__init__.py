"""Batch pipelines for telemetry, loyalty, delivery, outbreak and housing, plus publishing."""
