"""Step-level analyses and series operators against values worked out on paper."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import GIB, HOUR0, T, hand_rows, labels, sample
from fleetpulse.config import DEFAULT
from fleetpulse.functions.timefmt import utc_micros
from fleetpulse.operators import vector
from fleetpulse.plans import adoption, analyses, measures, report
from fleetpulse.sources.samples import SAMPLES_SCHEMA

END = utc_micros(T)
DOMAINS = {"a.example": 2, "b.example": 1, None: 1, "d.example": 1}
ADOPTERS = {"a.example": 1, "b.example": 1, "d.example": 1}
INSTALLS = {("a.example", "db.v0.9.0"): 1, ("a.example", "mq.v1.0.0"): 1, ("b.example", "db.v0.10.0"): 1, ("d.example", "mq.v1.0.0"): 1}
COMPONENTS = {"c1": 1, "c2": 1, "c3": 1, "c5": 1}
PACKAGES = {"c1": 2, "c3": 1, "c5": 1, "c6": 1}
# The hand-built fleet has nodes and memory on clusters with the platform: 3, 3, 6, 1 and 16, 8, 32, 4.
MEANS = {("nodes", True): 3.25, ("ram", True): 15.0, ("cpu_capacity", True): 6.0, ("nodes", False): 7.0, ("cpu_capacity", False): 100.0}


@pytest.fixture(scope="module")
def fleet(spark):
    more = [
        sample("cluster:capacity_cpu_cores:sum", labels(_id="c1"), HOUR0, 8),
        sample("cluster:capacity_cpu_cores:sum", labels(_id="c2"), HOUR0, 4),
        sample("cluster:capacity_cpu_cores:sum", labels(_id="c4"), HOUR0, 100),
        sample("cluster:node_instance_type_count:sum", labels(_id="c4"), HOUR0, 7),
    ]
    return spark.createDataFrame(hand_rows() + more, SAMPLES_SCHEMA).cache()


def at_hours(df, hours=(0, 1)):
    """{keys: value} of each instant, the value being the last column."""
    rows = [tuple(r) for r in df.collect()]
    out = {h: {r[1] if len(r) == 3 else r[1:-1]: r[-1] for r in rows if r[0] == h} for h in hours}
    assert sum(map(len, out.values())) == len(rows)
    return out


@pytest.mark.parametrize("name, expected", [
    ("subscriptions_by_domain", DOMAINS),
    ("adopters_by_domain", ADOPTERS),
    ("installs_by_domain", INSTALLS),
    ("platform_components_by_cluster", COMPONENTS),
    ("packages_by_cluster", PACKAGES),
    ("clusters_by_platform_version", {"0.9.0": 4}),
])
def test_counts(fleet, name, expected):
    assert at_hours(getattr(analyses, name)(fleet, END)) == {0: expected, 1: expected}


def test_means(fleet):
    for (gauge, platform), value in MEANS.items():
        found = {r.x: r.value for r in analyses.fleet_mean(fleet, END, gauge, platform).collect()}
        assert found[0] == value and found.get(1) == {("nodes", True): 3.75, ("ram", True): 15.0}.get((gauge, platform))
    coarse = {(r.analysis, r.x): r.value for r in analyses.coarse_step_variants(fleet, END).collect()}
    assert {k: v for k, v in coarse.items() if k[1] == 0} == {
        (f"{'' if platform else 'no_'}platform_mean_{gauge}", 0): value for (gauge, platform), value in MEANS.items()
    }


def test_instants(fleet):
    found = {}
    for r in analyses.instant_variants(fleet, END).filter("x = 0").collect():
        found.setdefault(r.analysis, {})[tuple(v for v in (r.email_domain, r._id, r.name, r.version) if v)] = r.value
    key = lambda k: tuple(v for v in (k if isinstance(k, tuple) else (k,)) if v)
    expected = [DOMAINS, ADOPTERS, INSTALLS, COMPONENTS, PACKAGES, {"0.9.0": 4}, {None: 6.0}]
    names = ["subscriptions_by_domain", "adopters_by_domain", "installs_by_domain", "platform_components_by_cluster",
             "packages_by_cluster", "clusters_by_platform_version", "platform_mean_cpu_capacity"]
    assert found == {n: {key(k): v for k, v in e.items()} for n, e in zip(names, expected, strict=True)}


def test_presence(fleet):
    found = {(r.variant, r.email_domain or r._id, r.version): r.value for r in analyses.presence_variants(fleet, END).filter("x = 1").collect()}
    expected = {("external_domains", d, None): n for d, n in DOMAINS.items()}
    expected |= {("platform_series", c, None): 1 for c in ("c1", "c2", "c3", "c5", "c6")}
    expected |= {("package_series", c, None): n for c, n in {"c1": 2, "c3": 2, "c4": 1, "c5": 1, "c6": 1}.items()}
    assert found == expected | {("version_steps", c, "0.9.0"): 1 for c in ("c1", "c2", "c3", "c5", "c6")}


@pytest.mark.parametrize("step", [300, 30])
def test_conditions_must_hold_at_the_same_step(spark, step):
    """A package that is healthy, unretired and beside the platform, but never all at once; and once for a moment."""
    at = lambda minutes: T - dt.timedelta(minutes=minutes)
    ran = lambda cluster, name, minutes: sample("csv_succeeded", labels(_id=cluster, name=name) if cluster else labels(name=name), at(minutes), 1)
    gone = lambda cluster, name, minutes: sample("csv_abnormal", labels(_id=cluster, name=name, reason="Replaced"), at(minutes), 0)
    rows = [
        ran("a", "packageserver", 50), ran("a", "db.v1", 40),  # the platform is gone when the package comes
        ran("b", "packageserver", 30), ran("b", "db.v1", 30), gone("b", "db.v1", 30),
        ran("c", "packageserver", 30), ran("c", "db.v1", 30), gone("c", "db.v1", 20),
        ran(None, "packageserver", 10), ran(None, "db.v1", 10),
    ]
    cfg = DEFAULT.with_(step=step)
    found = at_hours(analyses.packages_by_cluster(spark.createDataFrame(rows, SAMPLES_SCHEMA), END, cfg), [0])
    assert found == {0: {"c": 1, None: 1}}


def test_series_operators(spark):
    nan = float("nan")
    rows = [
        sample("m", labels(_id="a", name="x"), HOUR0, 1), sample("m", labels(_id="a", name="y"), HOUR0, 3),
        sample("m", labels(_id="a", name="z"), HOUR0, 3), sample("m", labels(_id="a", name="n"), HOUR0, nan),
        sample("m", labels(_id="b", name="x"), HOUR0, 5), sample("r", labels(_id="a", name="x"), HOUR0, 0),
        sample("r", labels(_id="b", name="x", extra="1"), HOUR0, 0),
    ]
    feed = spark.createDataFrame(rows, SAMPLES_SCHEMA)
    start = T - dt.timedelta(hours=1)
    named = lambda df: sorted("".join(p.value for p in r.labels) for r in df.collect())
    assert named(vector.series_unless(feed, "m", "r", start, T)) == ["an", "ay", "az", "bx"]
    assert named(vector.series_unless(feed, "m", "r", start, T, on=["_id", "name"])) == ["an", "ay", "az"]
    assert named(vector.series_unless(feed, "m", "r", start, T, on=["_id"])) == []
    top = vector.topk_series(feed, "m", "x|y|z|n", start, T, k=2)
    assert named(top) == ["ay", "az", "bx"]
    (mean,) = vector.fleet_mean_per_step(feed.filter("NOT isnan(value)"), "m", start, T).collect()
    assert (mean.value, mean.series) == (3.0, 4)


def test_point_measures(fleet):
    """Each hour is read at its end, hour 0 a second earlier: the samples two minutes before are seen."""
    rows = measures.point_measures_long(fleet, [END]).filter("hour = 0").collect()
    of = lambda name: {(r._id, r.email_domain or r.name or r.value) for r in rows if r.measure == name}
    assert of("email_clusters") == {("c1", "a.example"), ("c2", "a.example"), ("c3", "b.example"), ("c4", None), ("c6", "d.example")}
    assert of("olm_operators") == {(c, "packageserver") for c in ("c1", "c2", "c3", "c5", "c6")}
    assert of("olm_retired") == {("c6", "packageserver")}
    assert of("retired_operators") == {("c6", "packageserver"), ("c3", "mq.v0.5.0")}
    assert of("clusters_nodes") == {("c1", 3), ("c2", 3), ("c3", 6), ("c4", 7), ("c6", 1)}
    assert of("clusters_ram") == {("c1", 16), ("c2", 8), ("c3", 32), ("c6", 4)} and GIB == 2**30


def test_adoption_over_time(fleet):
    long = measures.hourly_measures_long(fleet, [END])
    journey = {r.email_domain: r for r in adoption.adoption_journey(long).collect()}
    assert {d: r.clusters for d, r in journey.items()} == DOMAINS
    first = (T - dt.timedelta(hours=1)).replace(tzinfo=None)
    a, nobody = journey["a.example"], journey[None]
    assert (a.first_seen, a.first_platform, a.first_adopted, a.last_seen) == (first, first, first, T.replace(tzinfo=None))
    assert (nobody.first_platform, nobody.first_adopted) == (None, None)
    rollout = {(r.package, r.version): (r.clusters, r.new_clusters, r.days_out, r.share) for r in adoption.version_rollout(report.ReportSets(long)).collect()}
    assert rollout == {("db", "v0.9.0"): (2, 2, 0, pytest.approx(2 / 3)), ("db", "v0.10.0"): (1, 1, 0, pytest.approx(1 / 3)), ("mq", "v1.0.0"): (2, 2, 0, 1.0)}


LONG = "report_end_us long, measure string, hour int, _id string, email_domain string, name string, version string, value double"


def test_customer_usage(fleet, spark):
    """Cluster c1 uses 4 and 8 cores, c2 -1 and 2, with 16 and 8 GiB in both hours; made-up readings make one customer's odd."""
    sets = report.ReportSets(measures.hourly_measures_long(fleet, [END]))
    found = {r.email_domain: tuple(r)[2:] for r in adoption.customer_usage(sets).collect()}
    assert found["a.example"] == (2, 4, 14.0, 6.0, 48.0, 16.0, 14.0)
    assert found[None] == (1, 2, None, None, None, None, 7.0)
    inf = float("inf")
    rows = [(0, "email_clusters", h, c, d, None, None, None) for h, c, d in [(0, "x", "p"), (0, "x", "q"), (1, "x", "p"), (0, None, "p")]]
    rows += [(0, "clusters_cpu", 0, "x", None, None, None, inf), (0, "clusters_cpu", 1, "x", None, None, None, 3.0)]
    found = adoption.customer_usage(report.ReportSets(spark.createDataFrame(rows, LONG))).collect()
    assert {tuple(r)[1:5] for r in found} == {("p", 1, 2, 3.0), ("q", 1, 1, None)}


def test_adopter_retention(spark):
    """Customers a and b start in week 1, b pauses in week 2; c starts in week 3 and d never uses a package."""
    week = 7 * 24 * 3600 * 1_000_000
    used = {"a": [1, 2, 3, 4], "b": [1, 3], "c": [3]}
    rows = []
    for domain, weeks in [*used.items(), ("d", [1, 2]), (None, [1])]:
        for w in weeks:
            kinds = ["email_clusters", "olm_operators", *(["csv_operators"] if domain != "d" else [])]
            rows += [(w * week, k, 5, f"of {domain}", domain if k == "email_clusters" else None, None if k == "email_clusters" else k, None, None) for k in kinds]
    found = adoption.adopter_retention(report.ReportSets(spark.createDataFrame(rows, LONG)), 4 * week).collect()
    assert {(r.start // week, r.report_end_us // week): tuple(r)[2:] for r in found} == {
        (1, 1): (2, 2, 0, 1.0), (1, 2): (2, 1, 0, 0.5), (1, 3): (2, 2, 1, 1.0), (1, 4): (2, 1, 0, 0.5), (3, 3): (1, 1, 0, 1.0), (3, 4): (1, 0, 0, 0.0)
    }
