"""Structured Streaming jobs over the update feed.

No job sets a watermark, so messages and their duplicates are handled however late they arrive.
"""
