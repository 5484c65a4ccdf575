"""Readers of landed evidence and writers of run outputs."""
