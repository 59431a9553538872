"""Datasets and analytics for live-stream chat, paid messages and moderation, on PySpark."""
