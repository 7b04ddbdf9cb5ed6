"""Spending analytics for many funds at once, on Apache Spark.

``operators`` contains the analyses, implemented as DataFrame transformations. ``plans`` and
``streaming`` apply them to the fund tables as runnable jobs, and ``sources`` reads and writes data.
"""

from panelspark.operators.index import PanelIndex
from panelspark.operators.summary import summarize

__all__ = ["PanelIndex", "summarize"]
