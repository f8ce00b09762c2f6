"""Plain SQL statements of what the report queries compute, for checking the plans.

Each statement runs on DuckDB over the tables registered as views under their
own names (samples, report_history, ...). They are written independently of
the DataFrame plans and serve as executable definitions in tests.
"""

from __future__ import annotations

from importlib import resources

from fleetpulse.functions.timefmt import utc_micros


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str | None, report_end="2024-01-08", hours: int = 168, with_sets: bool = True,
              with_report_sets: bool = False, final: str = "") -> str:
    """Complete statement `name` (or the `final` SELECT), after the shared CTEs it reads."""
    parts = []
    if with_sets:
        parts.append(load("hourly_sets"))
    if with_report_sets:
        parts.append(load("report_sets"))
    parts.append(load(name) if name else final)
    text = "\n".join(parts)
    return text.replace("{T_US}", str(utc_micros(report_end))).replace("{HOURS}", str(hours))


def _measure_sql(final: str, report_end="2024-01-08", hours: int = 168) -> str:
    return statement(None, report_end, hours, final=final)


HOUR_US = 3_600_000_000
report_end_default = "2024-01-08"


def grid_statement(name: str, lo_us: int, hi_us: int, report_end="2024-01-08", hours: int = 168,
                   step: int = 300, lookback: int = 300, **subs) -> str:
    """Statement `name` after the step-grid CTEs over (lo_us, hi_us]."""
    text = load("step_grid_cte") + load(name)
    values = {"LO_US": lo_us, "HI_US": hi_us, "STEP_US": step * 1_000_000, "LOOK_US": lookback * 1_000_000,
              "T_US": utc_micros(report_end), "HOURS": hours, **subs}
    for k, v in values.items():
        text = text.replace("{" + k + "}", str(v))
    return text


def _analysis(name: str, window_h: int, report_end="2024-01-08", hours: int = 168, **subs) -> str:
    t = utc_micros(report_end)
    return grid_statement(name, t - (hours - 1 + window_h) * HOUR_US, t, report_end, hours, **subs)


def _fleet(metric: str, divisor: str, with_platform: bool) -> str:
    return _analysis("fleet_mean", 1, METRIC=metric, DIV=divisor, NOT="" if with_platform else "NOT",
                     WITH="with" if with_platform else "without")


def statements() -> dict[str, str]:
    """Every query that has a SQL definition, by query name."""
    out = {
        "email_clusters": _measure_sql("SELECT hour, _id, email_domain FROM m1"),
        "platform_components": _measure_sql("SELECT hour, _id, name, version FROM m2"),
        "platform_retired": _measure_sql("SELECT hour, _id, name, version FROM m3"),
        "healthy_packages": _measure_sql("SELECT hour, _id, name FROM m4"),
        "retired_components": _measure_sql("SELECT hour, _id, name FROM m5"),
        "hourly_gauges": _measure_sql("SELECT measure, hour, _id, value FROM gauges"),
        "weekly_report": statement("weekly_report", with_report_sets=True),
        "literal_span_report": statement("weekly_report", hours=4, with_report_sets=True),
        "history_clean": load("history_typed") + load("history_clean"),
        "history_preview": load("history_typed") + load("history_latest") + load("history_preview"),
        "week_over_week_changes": load("history_typed") + load("history_latest") + load("week_over_week_changes"),
        "report_request_parse": load("report_request_parse"),
    }
    for name in ["customer_counts", "unique_operators", "cohort_cluster_counts", "hourly_cohorts",
                 "cohort_resource_means", "cohort_utilization", "operator_versions", "latest_version_share",
                 "packages_per_cluster_buckets", "platform_versions", "package_version_counts", "package_pairs",
                 "package_footprint"]:
        out[name] = statement(name, with_report_sets=True)
    for name in ["subscriptions_by_domain", "adopters_by_domain", "installs_by_domain"]:
        out[name] = _analysis(name, 3)
    for name in ["platform_components_by_cluster", "packages_by_cluster", "clusters_by_platform_version",
                 "step_grid", "series_presence", "fleet_mean_per_step", "series_unless", "topk_series",
                 "label_match_filter", "group_left_match"]:
        out[name] = _analysis(name, 1)
    out["platform_mean_cpu_capacity"] = _fleet("cluster:capacity_cpu_cores:sum", "1.0", True)
    out["platform_mean_nodes"] = _fleet("cluster:node_instance_type_count:sum", "1.0", True)
    out["platform_mean_ram"] = _fleet("cluster:memory_usage_bytes:sum", "1073741824.0", True)
    out["no_platform_mean_cpu_capacity"] = _fleet("cluster:capacity_cpu_cores:sum", "1.0", False)
    out["no_platform_mean_nodes"] = _fleet("cluster:node_instance_type_count:sum", "1.0", False)
    out["no_platform_mean_ram"] = _fleet("cluster:memory_usage_bytes:sum", "1073741824.0", False)
    out["instant_read"] = load("instant_read").replace("{T_US}", str(utc_micros(report_end_default)))
    for name in ["sample_landing", "sample_quality_summary", "cluster_lifetimes"]:
        out[name] = load(name)
    out["sample_rollup"] = f"WITH landed AS ({load('sample_landing')})\n" + load("sample_rollup")
    out["platform_version_counts"] = statement("platform_version_counts", with_report_sets=True)
    out["sample_stream_landing"] = out["sample_landing"]
    out["stream_hourly_measures"] = statement("measures_long")
    weeks = ["2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29"]
    out["weekly_report_range"] = " UNION ALL ".join(
        f"SELECT * FROM ({statement('weekly_report', w, with_report_sets=True)})" for w in weeks
    )
    out["stream_weekly_report"] = out["weekly_report_range"]
    out["package_name_versions"] = load("package_name_versions")
    out["resource_means_fold"] = statement("resource_means_fold", with_report_sets=True)
    out["latest_version_numeric"] = statement("latest_version_numeric", with_report_sets=True)
    for name in ["domain_cluster_counts", "package_adoption_trend"]:
        out[name] = " UNION ALL ".join(
            f"SELECT * FROM ({statement(name, w, with_report_sets=True)})" for w in weeks
        )
    point = load("point_sets").replace("{T_US}", str(utc_micros(report_end_default))).replace("{HOURS}", "168")
    out["point_measures"] = point + load("measures_long")
    out["measure_gap_fill"] = (
        f"WITH window_long AS ({statement('measures_long')}), "
        f"point_long AS ({point + load('measures_long')}),\n" + load("measure_gap_fill")
    )
    history = load("history_typed") + load("history_latest") + "SELECT * FROM latest"
    out["history_merge"] = (
        f"SELECT * FROM ({history}) h WHERE h.\"Date\" <> DATE '{report_end_default}'\nUNION ALL\n"
        f"SELECT CAST(strptime(w.\"Date\", '%m/%d/%Y') AS DATE) AS \"Date\", w.* EXCLUDE (\"Date\") "
        f"FROM ({statement('weekly_report', with_report_sets=True)}) w"
    )
    out["response_decode"] = load("response_rows") + load("response_decode")
    out["response_measures"] = load("response_rows") + load("response_measures")
    out["response_outcomes"] = load("response_outcomes")
    response_sets = load("response_sets").replace("{MEASURES}", out["response_measures"])
    out["response_weekly_report"] = " UNION ALL ".join(
        "SELECT * FROM (" + (response_sets + load("report_sets") + load("weekly_report")).replace("{T_US}", str(utc_micros(w))) + ")"
        for w in weeks
    )
    out["report_run_outcomes"] = load("report_run_outcomes").replace("{REQUESTS}", load("report_request_parse"))
    out["install_failures"] = statement("install_failures")
    end = utc_micros(report_end_default)
    out["series_window_read"] = grid_statement("series_window_read", end - HOUR_US, end)
    for name, part in [("customer_adoption_journey", "customer_hours"), ("version_rollout", "active_days")]:
        every = " UNION ALL ".join(f"SELECT * FROM ({statement(part, w, with_report_sets=True)})" for w in weeks)
        out[name] = f"WITH {part} AS ({every})\n" + load(name)
    return out
