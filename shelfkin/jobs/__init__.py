"""Batch entry points that read and write folders: initialization, serving, updates and rebuilds."""
