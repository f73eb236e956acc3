"""Sources: typed feed readers and JSON body parsing."""

from starloom.sources.feeds import FEED_NAMES, Feeds, read_feed

__all__ = ["FEED_NAMES", "Feeds", "read_feed"]
