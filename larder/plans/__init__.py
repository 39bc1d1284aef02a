"""Runnable jobs: operators bound to a folder of tables, addressable by name."""
