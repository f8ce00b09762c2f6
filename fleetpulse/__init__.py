"""fleetpulse: fleet telemetry to weekly adoption and resource reports, on Spark.

Clusters report labelled samples; the library resamples them onto a step
grid, reduces them to hourly measures per cluster, forms hourly cohorts, and
aggregates a week into one 26-column report row kept in a history table.
All work is expressed as DataFrame operations that Spark plans and scales.
"""

from fleetpulse.config import ReportConfig, DEFAULT

__all__ = ["ReportConfig", "DEFAULT"]
