"""Report configuration: windows, label patterns and the layout of the output columns.

Everything a weekly run can vary lives in one frozen dataclass so that a job
is fully described by (samples, report ends, config).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Metric names of the telemetry feed.
SUBSCRIPTION = "subscription_labels"
CSV_SUCCEEDED = "csv_succeeded"
CSV_ABNORMAL = "csv_abnormal"
CLUSTER_CPU = "cluster:cpu_usage_cores:sum"
CLUSTER_CAPACITY_CPU = "cluster:capacity_cpu_cores:sum"
CLUSTER_NODES = "cluster:node_instance_type_count:sum"
CLUSTER_MEMORY = "cluster:memory_usage_bytes:sum"
WORKLOAD_CPU = "workload:cpu_usage_cores:sum"
WORKLOAD_MEMORY = "workload:memory_usage_bytes:sum"

# Hourly gauge measures: measure name -> (metric, divisor applied to the hourly mean).
GIB = float(2**30)
GAUGES = {
    "clusters_cpu": (CLUSTER_CPU, 1.0),
    "clusters_nodes": (CLUSTER_NODES, 1.0),
    "clusters_ram": (CLUSTER_MEMORY, GIB),
    "workload_cpu": (WORKLOAD_CPU, 1.0),
    "workload_ram": (WORKLOAD_MEMORY, GIB),
}

# The ten hourly measures, in the order the report defines them.
MEASURES = [
    "email_clusters",
    "olm_operators",
    "olm_retired",
    "csv_operators",
    "retired_operators",
    "clusters_cpu",
    "clusters_nodes",
    "clusters_ram",
    "workload_cpu",
    "workload_ram",
]

# Report columns, in output order, with their Spark SQL types.
REPORT_COLUMNS = [
    ("Date", "string"),
    ("total_customers", "bigint"),
    ("olm_customers", "bigint"),
    ("unique_operators", "bigint"),
    ("olm_clusters", "bigint"),
    ("optional_clusters", "bigint"),
    ("avg_cpu_olm_clusters", "double"),
    ("avg_node_olm_clusters", "double"),
    ("avg_ram_olm_clusters", "double"),
    ("avg_cpu_optional_clusters", "double"),
    ("avg_node_optional_clusters", "double"),
    ("avg_ram_optional_clusters", "double"),
    ("workload_cpu_olm_clusters", "double"),
    ("workload_ram_olm_clusters", "double"),
    ("workload_cpu_optional_clusters", "double"),
    ("workload_ram_optional_clusters", "double"),
    ("olm_utilization_cpu", "double"),
    ("optional_utilization_cpu", "double"),
    ("olm_utilization_ram", "double"),
    ("optional_utilization_ram", "double"),
    ("avg_cluster", "double"),
    ("clusters_one", "bigint"),
    ("clusters_twoToFour", "bigint"),
    ("clusters_fiveToNine", "bigint"),
    ("cluster_MoreTen", "bigint"),
    ("latest_version", "double"),
]
REPORT_NAMES = [c for c, _ in REPORT_COLUMNS]
COUNT_COLUMNS = [c for c, t in REPORT_COLUMNS if t == "bigint"]
FIGURE_COLUMNS = REPORT_NAMES[1:]


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the hourly measures and the weekly report.

    hours: hours counted back from the report end (168 = one week).
    step, lookback: grid step and staleness window, in seconds.
    internal_domains: full-match pattern of customer domains that are not
        external customers.
    platform_names: full-match pattern of the package manager's own component.
    retired_reasons: full-match pattern of the csv_abnormal reasons that mark
        a component as replaced.
    bucket_edges: inclusive (low, high) ranges of packages per cluster; None
        as high means unbounded.
    time_agg: "mean" for a true per-cluster mean over hours, "fold" for the
        legacy hour-by-hour re-averaging.
    version_order: "text" compares versions by code point, "numeric" by their
        digit runs read as integers.
    """

    hours: int = 168
    step: int = 300
    lookback: int = 300
    internal_domains: str = r"internal.example|(.*\.|^)corp.example"
    platform_names: str = r"packageserver.*"
    retired_reasons: str = r"Replaced|BeingReplaced"
    bucket_edges: tuple = field(default=((1, 1), (2, 5), (6, 9), (10, None)))
    time_agg: str = "mean"
    version_order: str = "text"

    def with_(self, **kw) -> "ReportConfig":
        return replace(self, **kw)


DEFAULT = ReportConfig()
