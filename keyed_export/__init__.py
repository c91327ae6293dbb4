"""Grouped, dated file exports of a product catalog, built on Spark DataFrames.

The export writes ``<dest>/<yyyyMMdd>/<LocNbr>_<DeptNbr>.csv`` per
(division, department), each holding ``LocNbr,DeptNbr,v1,...,vn`` and a
newline.  Start with :func:`catalog_export`; :class:`CatalogStream` keeps
the export current from a stream of catalog changes.
"""

from keyed_export.plans.export import catalog_export, export_counts
from keyed_export.plans.readback import parse_export_folder
from keyed_export.session import ship_package
from keyed_export.streaming.catalog_stream import CatalogStream

__all__ = ["CatalogStream", "catalog_export", "export_counts", "parse_export_folder", "ship_package"]
