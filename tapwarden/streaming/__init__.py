"""Structured Streaming: flow messages, the detector and its monitors."""
