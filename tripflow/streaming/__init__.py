"""Structured Streaming jobs over yellow trip files arriving in a landing folder.

Every job declares the input schema up front, keeps its progress (and any
state) in a checkpoint folder so that a stop and restart neither loses nor
repeats input, and writes through an idempotent sink.
"""
