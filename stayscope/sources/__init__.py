"""Readers and writers for exports, tables, run history, the monitoring log and saved models."""
