"""Streaming jobs. None uses a watermark, because late-arriving messages must never be dropped."""
