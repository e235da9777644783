"""Readers and writers of delivery files, landing lines, reports and the stored table."""
