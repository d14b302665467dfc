"""The wired warehouse model and end-to-end jobs."""
