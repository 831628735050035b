"""Fleet activity and incentive-agreement analytics on Spark.

The package turns a fleet roster, daily and hourly driver activity, and
incentive-campaign calculations into the weekly agreement report: per car and
week the online hours, peak hours, billings and campaign figures, the tier each
car reached and the fleet bonus it earns, plus monthly car and driver totals.

Layout:

- ``sources``: declared schemas, table readers, the roster CSV reader and the
  versioned snapshot sink.
- ``functions``: column expressions (peak schedule, measures, JSON fields,
  calendar helpers, text clean-up).
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``plans``: jobs that read the tables under a folder and return a result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

from fleetpulse.config import ReportConfig

__all__ = ["ReportConfig"]
