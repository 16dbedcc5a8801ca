"""seatline: analytics for a business that sells seats at scheduled classes, on Spark.

Raw change logs, an archive of the old shop, a payment ledger, web analytics, search
statistics and ad spend go in; conformed core tables, marts, reports, geographic
targeting plans and data-quality audits come out. Every operator takes and returns
DataFrames, so a build is one Catalyst plan per output, with shuffles and writes as
the only boundaries.
"""

from seatline.config import Params

__all__ = ["Params"]
