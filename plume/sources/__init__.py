"""Readers and writers: post CSV, landed JSON events and trend responses."""
