"""Hand-built telemetry: six clusters over two hours, small enough to check on paper.

All cluster ids, domains and package names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetpulse.sources.samples import SAMPLES_SCHEMA

T = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
HOUR0 = T - dt.timedelta(minutes=2)
HOUR1 = T - dt.timedelta(minutes=62)
GIB = 2**30


def labels(**kv):
    return [{"name": k, "value": v} for k, v in kv.items()]


def sample(metric, lab, ts, value):
    return (metric, lab, ts, float(value), ts + dt.timedelta(seconds=5))


CLUSTERS = {
    # id: (domain, has platform, packages {name: healthy value}, retired [(name, version, reason)])
    "c1": ("a.example", True, {"db.v0.9.0": 1, "mq.v1.0.0": 1}, []),
    "c2": ("a.example", True, {"db.v0.9.0": 0}, []),
    "c3": ("b.example", True, {"db.v0.10.0": 1, "mq.v0.5.0": 1}, [("mq.v0.5.0", None, "Replaced")]),
    "c4": (None, False, {"db.v0.9.0": 1}, []),
    "c5": ("eu.corp.example", True, {"db.v0.9.0": 1}, []),
    "c6": ("d.example", True, {"mq.v1.0.0": 1}, [("packageserver", "0.9.0", "BeingReplaced")]),
}

# Gauges as (hour 0, hour 1): cpu, nodes, memory GiB, workload cpu, workload memory GiB.
GAUGES = {
    "c1": ((4, 8), (3, 5), (16, 16), (2, 2), (4, 8)),
    "c2": ((-1, 2), (3, 3), (8, 8), (1, 1), (2, 2)),
    "c3": ((10, 0), (6, 6), (32, 32), (5, 1), (8, 8)),
    "c6": ((5, 5), (1, 1), (4, 4), (4, 4), (3, 3)),
}
GAUGE_METRICS = [
    ("cluster:cpu_usage_cores:sum", 1),
    ("cluster:node_instance_type_count:sum", 1),
    ("cluster:memory_usage_bytes:sum", GIB),
    ("workload:cpu_usage_cores:sum", 1),
    ("workload:memory_usage_bytes:sum", GIB),
]


def hand_rows():
    rows = []
    for cid, (domain, platform, packages, retired) in CLUSTERS.items():
        for hour, ts in ((0, HOUR0), (1, HOUR1)):
            sub = labels(_id=cid, email_domain=domain) if domain else labels(_id=cid)
            rows.append(sample("subscription_labels", sub, ts, 1))
            if platform:
                rows.append(sample("csv_succeeded", labels(_id=cid, name="packageserver", version="0.9.0"), ts, 1))
            for name, value in packages.items():
                rows.append(sample("csv_succeeded", labels(_id=cid, name=name), ts, value))
            for name, version, reason in retired:
                lab = labels(_id=cid, name=name, version=version, reason=reason) if version else labels(
                    _id=cid, name=name, reason=reason)
                rows.append(sample("csv_abnormal", lab, ts, 1))
            if cid in GAUGES:
                for (metric, scale), pair in zip(GAUGE_METRICS, GAUGES[cid]):
                    rows.append(sample(metric, labels(_id=cid), ts, pair[hour] * scale))
    return rows


def hand_samples(spark):
    return spark.createDataFrame(hand_rows(), SAMPLES_SCHEMA)


EXPECTED_REPORT = {
    "Date": "1/8/2024",
    "total_customers": 4,
    "olm_customers": 3,
    "unique_operators": 4,
    "olm_clusters": 3,
    "optional_clusters": 3,
    "avg_cpu_olm_clusters": 4.333333,
    "avg_node_olm_clusters": 4.333333,
    "avg_ram_olm_clusters": 18.666667,
    "avg_cpu_optional_clusters": 5.333333,
    "avg_node_optional_clusters": 3.666667,
    "avg_ram_optional_clusters": 17.333333,
    "workload_cpu_olm_clusters": 2.0,
    "workload_ram_olm_clusters": 5.333333,
    "workload_cpu_optional_clusters": 3.0,
    "workload_ram_optional_clusters": 5.666667,
    "olm_utilization_cpu": 0.458333,
    "optional_utilization_cpu": 0.558333,
    "olm_utilization_ram": 0.291667,
    "optional_utilization_ram": 0.458333,
    "avg_cluster": 1.25,
    "clusters_one": 3,
    "clusters_twoToFour": 1,
    "clusters_fiveToNine": 0,
    "cluster_MoreTen": 0,
    "latest_version": 80.0,
}
