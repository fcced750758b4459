"""snapmart: a Spark engine that turns a drifting daily feed of cumulative counts
into a validated, incrementally maintained star schema."""

from snapmart.spec import DEFAULT_SPEC, FeedSpec

__all__ = ["DEFAULT_SPEC", "FeedSpec"]
