"""Requested report runs: raw arguments to a report end and a save decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import parse_report_date


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, report_end, valid, save, reason ('format' or 'calendar'; null when valid).

    A date is valid when, after trimming, it is exactly eight digits MMDDYYYY
    naming a real date; the report end is that midnight UTC. Saving needs the
    flag to be exactly 'y' or 'yes'.
    """
    text = F.trim(F.col("date_arg"))
    end = parse_report_date(F.col("date_arg"))
    reason = (
        F.when(~F.coalesce(text.rlike(r"\A[0-9]{8}\z"), F.lit(False)), "format")
        .when(end.isNull(), "calendar")
    )
    return requests.select(
        "request_id",
        end.alias("report_end"),
        end.isNotNull().alias("valid"),
        F.coalesce(F.col("save_arg").isin("y", "yes"), F.lit(False)).alias("save"),
        reason.alias("reason"),
    )
