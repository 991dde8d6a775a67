"""Whole jobs: compose operators over a folder of landed tables, gate and write."""
