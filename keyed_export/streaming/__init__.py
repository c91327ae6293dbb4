"""Keeping the export current from a stream of catalog changes."""

from keyed_export.streaming.catalog_stream import CatalogStream
from keyed_export.streaming.refresh_notices import RefreshNotices

__all__ = ["CatalogStream", "RefreshNotices"]
