"""Runnable jobs over a folder of tables."""
