"""Readers and writers for feeds, the message topic, storage layers and scratch space."""
