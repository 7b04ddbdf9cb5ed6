"""DataFrame transformations for analyzing keyed panel data.

A panel stores many series in one table, and a ``PanelIndex`` specifies their key and ordering columns.
Every operator processes all series at once. Lags are row-based, so gaps are not filled. Invalid
arguments raise an exception, but a short or degenerate series produces nulls and never fails the job.
"""
