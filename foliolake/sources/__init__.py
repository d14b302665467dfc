"""Declared schemas, feed readers and warehouse table storage."""
