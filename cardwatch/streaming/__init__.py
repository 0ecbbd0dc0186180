"""Structured Streaming: bus capture in, stream and dead-letter tables out."""
