"""Structured Streaming: the listing table kept current over arriving bronze files."""

from pricelake.streaming.listings import stream_listing_load

__all__ = ["stream_listing_load"]
