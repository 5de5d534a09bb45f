"""Broker metrics: intake of raw readings and the dashboard and alert queries.

Samples are ``(ts, metric, labels map<string,string>, value)``. A series is a
metric with one label set, named by its canonical text
``metric{k1="v1",k2="v2"}``. Gauge panels take one value per series per step
(the latest in the step) before summing, so sums do not grow with the scrape
rate.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from shopstream.functions.text import series_text
from shopstream.operators.ranking import global_rank

LABELS = MapType(StringType(), StringType(), True)

# Object-name patterns of the broker exporter's intake lists.
DEFAULT_ALLOW = [
    "java.lang:*",
    "kafka.cluster:*",
    "kafka.log:*",
    "kafka.server:type=KafkaServer,name=BrokerState",
    "kafka.server:type=BrokerTopicMetrics,*",
]
DEFAULT_DENY = [
    "java.lang:type=ClassLoading,*",
    "kafka.utils:*",
    "kafka.log:type=Log,name=LogEndOffset,*",
    "kafka.cluster:type=Partition,name=UnderReplicated,*",
]

# Port appended to the host to form the instance label.
EXPORTER_PORT = "9991"


# ---- intake ----------------------------------------------------------------

def _object_name_parts(object_name: Column) -> tuple[Column, Column]:
    domain = F.substring_index(object_name, ":", 1)
    props = F.expr("substring(object_name, instr(object_name, ':') + 1)")
    return domain, props


def _pattern_predicate(pattern: str, domain: Column, props_map: Column) -> Column:
    dom, _, props = pattern.partition(":")
    if "*" in dom or "?" in dom:
        regex = "^" + "".join(".*" if ch == "*" else "." if ch == "?" else re.escape(ch)
                              for ch in dom) + "$"
        cond = domain.rlike(regex)
    else:
        cond = domain == F.lit(dom)
    if props.strip() == "*":
        return cond
    pairs = [p for p in props.split(",") if p != ""]
    open_ended = bool(pairs) and pairs[-1] == "*"
    if open_ended:
        pairs = pairs[:-1]
    for pair in pairs:
        key, _, value = pair.partition("=")
        cond = cond & F.coalesce(F.element_at(props_map, F.lit(key)) == F.lit(value), F.lit(False))
    if not open_ended:
        cond = cond & (F.size(props_map) == len(pairs))
    return cond


def intake_predicate(allow: list[str] | None = None, deny: list[str] | None = None):
    """Column that is true for readings kept by the allow and deny lists."""
    allow = DEFAULT_ALLOW if allow is None else allow
    deny = DEFAULT_DENY if deny is None else deny
    domain, props = _object_name_parts(F.col("object_name"))
    props_map = F.when(props == "", F.create_map().cast(LABELS)).otherwise(
        F.str_to_map(props, F.lit(","), F.lit("=")))
    allowed = F.lit(False)
    for p in allow:
        allowed = allowed | _pattern_predicate(p, domain, props_map)
    denied = F.lit(False)
    for p in deny:
        denied = denied | _pattern_predicate(p, domain, props_map)
    return allowed & ~denied


def filter_readings(readings: DataFrame, allow: list[str] | None = None,
                    deny: list[str] | None = None) -> DataFrame:
    """Keep readings whose object name matches an allow pattern and no deny
    pattern ('domain:k=v,...'; '*' and '?' are wildcards in the domain; a
    final ',*' or props '*' admits other properties)."""
    return readings.filter(intake_predicate(allow, deny))


def reading_text(object_name: Column, attribute: Column) -> Column:
    """'domain<k1=v1, k2=v2><path>leaf', properties in object-name order."""
    domain, props = _object_name_parts(object_name)
    has_path = F.instr(attribute, ".") > 0
    leaf = F.substring_index(attribute, ".", -1)
    path = F.when(has_path, F.expr("substring(attribute, 1, length(attribute) - "
                                   "length(substring_index(attribute, '.', -1)) - 1)")
                  ).otherwise(F.lit(""))
    return F.concat(domain, F.lit("<"), F.replace(props, F.lit(","), F.lit(", ")), F.lit(">"),
                    F.lit("<"), path, F.lit(">"), leaf)


def _filled(template: str, captures: list[Column]) -> Column:
    """``template`` with $1..$n replaced by the captures. A number beyond n
    counts by its first digits ($12 is $1 and a 2 if there is no twelfth
    capture); captured text is taken as it is."""
    parts = []
    for i, part in enumerate(re.split(r"\$([0-9]+)", template)):
        taken = len(part) if i % 2 else 0
        while taken and not 1 <= int(part[:taken]) <= len(captures):
            taken -= 1
        if taken:
            parts += [captures[int(part[:taken]) - 1], F.lit(part[taken:])]
        else:
            parts.append(F.lit("$" * (i % 2) + part))
    return F.concat(*parts)


def _group_count(pattern: str) -> int:
    """Capturing groups of a pattern, as Java counts them when it matches."""
    java = SparkSession.active().sparkContext._jvm.java.util.regex.Pattern
    return java.compile(pattern).matcher("").groupCount()


def with_relabel(readings: DataFrame, rules: list[dict], matched_only: bool = False
                 ) -> DataFrame:
    """Adds ``_metric`` and ``_labels``: the sample name and labels of each
    reading by the first rule, in ``rule_no`` order, whose regex matches the
    whole reading text (both null when none does).

    The first matching rule number is one chained test; only that rule's
    captures and templates are then evaluated.
    """
    ordered = sorted(rules, key=lambda r: r["rule_no"])
    groups = max([_group_count(r["pattern"]) for r in ordered] + [0])
    # Every rule's regex is padded with empty groups to the same group count,
    # so one capture expression per position serves all rules.
    regexes = {r["rule_no"]: f"^(?:{r['pattern']})$"
               + "()" * (groups - _group_count(r["pattern"])) for r in ordered}
    df = readings.withColumn("_text", reading_text(F.col("object_name"), F.col("attribute")))
    rule_no = F.lit(None).cast("int")
    for r in reversed(ordered):
        rule_no = F.when(F.col("_text").rlike(regexes[r["rule_no"]]),
                         F.lit(r["rule_no"])).otherwise(rule_no)
    df = df.withColumn("_rule", rule_no)
    if matched_only:
        # Unmatched readings leave as an explode of an empty array rather than
        # a filter, which the optimizer would push below this projection and
        # so evaluate the rule chain twice.
        keep = F.when(F.col("_rule").isNull(), F.array().cast("array<int>")).otherwise(
            F.array(F.col("_rule")))
        df = df.withColumn("_rule", F.explode(keep))

    # Each capture position takes the group of the chosen rule's own (literal,
    # compiled once) regex.
    for i in range(1, groups + 1):
        df = df.withColumn(f"_c{i}", F.coalesce(*[
            F.when(F.col("_rule") == n, F.regexp_extract("_text", rx, i))
            for n, rx in regexes.items()]))
    captures = [F.col(f"_c{i}") for i in range(1, groups + 1)]
    name, labels = F.lit(None).cast("string"), F.lit(None).cast(LABELS)
    for r in reversed(ordered):
        entries = sorted(json.loads(r["labels"] or "{}").items())
        rule_map = (F.create_map(*[x for k, v in entries
                                   for x in (F.lit(k), _filled(str(v), captures))])
                    if entries else F.create_map()).cast(LABELS)
        chosen = F.col("_rule") == r["rule_no"]
        labels = F.when(chosen, rule_map).otherwise(labels)
        name = F.when(chosen, _filled(r["name"], captures)).otherwise(name)
    instance = F.create_map(F.lit("instance"), F.concat("host", F.lit(":" + EXPORTER_PORT)))
    metric = F.regexp_replace(F.lower(name), "[^a-zA-Z0-9_:]", "_")
    return (df.withColumn("_metric", F.when(F.col("_rule").isNotNull(), metric))
            .withColumn("_labels", F.when(F.col("_rule").isNotNull(),
                                          F.map_concat(labels, instance)))
            .drop("_text", "_rule", *[f"_c{i}" for i in range(1, groups + 1)]))


def relabel_readings(readings: DataFrame, rules: list[dict], keep_reading: bool = False
                     ) -> DataFrame:
    """Samples from readings by the first matching relabel rule: the metric
    name takes capture groups, is lower-cased and sanitised; labels are the
    rule's labels with captures, plus ``instance``. Unmatched readings and
    null values drop out.

    ``rules`` is the relabel configuration (rule_no, pattern, name, labels as
    a JSON object). With ``keep_reading`` samples also have ``reading``, a hash
    of what was read, which is unique at one time.
    """
    reading = F.xxhash64("host", "object_name", "attribute").alias("reading")
    return (with_relabel(readings.filter(F.col("value").isNotNull()), rules, matched_only=True)
            .select(F.col("scraped_at").alias("ts"), F.col("_metric").alias("metric"),
                    F.col("_labels").alias("labels"), "value", *[reading] * keep_reading))


def intake_counts(readings: DataFrame, rules: list[dict], allow=None, deny=None) -> DataFrame:
    """One row: readings seen, dropped by the lists, without a value, and
    kept with a value but matched by no rule."""
    kept = intake_predicate(allow, deny)
    has_value = F.col("value").isNotNull()
    return with_relabel(readings, rules).agg(
        F.count("*").alias("readings"),
        F.count(F.when(~kept, 1)).alias("dropped"),
        F.count(F.when(kept & ~has_value, 1)).alias("without_value"),
        F.count(F.when(kept & has_value & F.col("_metric").isNull(), 1)).alias("unmatched"))


def collect_rules(rules_df: DataFrame) -> list[dict]:
    """The relabel configuration as a list; the rules become one expression."""
    return [r.asDict() for r in rules_df.orderBy("rule_no").collect()]


# ---- samples ---------------------------------------------------------------

def parse_samples(samples: DataFrame) -> DataFrame:
    """Samples with labels parsed into a map."""
    return samples.select("ts", "metric", F.from_json("labels", LABELS).alias("labels"), "value")


def label(name: str) -> Column:
    """A label's value, '' when the series lacks it."""
    return F.coalesce(F.element_at(F.col("labels"), F.lit(name)), F.lit(""))


def matches(matchers: dict[str, str] | None) -> Column:
    """Label equality matchers; '' matches a missing label."""
    cond = F.lit(True)
    for key, value in (matchers or {}).items():
        cond = cond & (label(key) == F.lit(value))
    return cond


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def select_series(samples: DataFrame, metric: str, matchers: dict[str, str] | None = None,
                  start=None, end=None) -> DataFrame:
    """Samples of one metric from ``start`` to ``end``, both included, satisfying the matchers,
    with the canonical series name; exact repeats collapse and NaN is kept.
    By default the range is the hour up to the table's greatest ts."""
    latest = samples.select(F.max("ts")).scalar()
    end_c = _ts(end) if end is not None else latest
    start_c = _ts(start) if start is not None else end_c - F.expr("INTERVAL 1 HOUR")
    picked = samples.filter((F.col("metric") == metric) & F.col("ts").between(start_c, end_c))
    picked = parse_samples(picked).filter(matches(matchers))
    return (picked.select(series_text(F.col("metric"), F.col("labels")).alias("series"),
                          "ts", "value")
            .dropDuplicates(["series", "ts", "value"]))


def current_values(samples: DataFrame, metric: str, matchers: dict[str, str] | None = None,
                   at=None) -> DataFrame:
    """Latest non-NaN value of each series of a metric at ``at`` (default: the
    greatest ts), ranked by value descending, then series name."""
    at_c = _ts(at) if at is not None else samples.select(F.max("ts")).scalar()
    picked = parse_samples(samples.filter((F.col("metric") == metric) & (F.col("ts") <= at_c)
                                          & ~F.isnan("value")))
    latest = (picked.filter(matches(matchers))
              .groupBy(series_text(F.col("metric"), F.col("labels")).alias("series"))
              .agg(F.max(F.struct("ts", "value")).alias("_l"))
              .select("series", F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value")))
    return global_rank(latest, [F.col("value").desc(), F.col("series").asc()]).select(
        "series", "ts", "value", F.col("rank").cast("int").alias("rank"))


def step_samples(samples: DataFrame, metrics: list[str], matchers: dict[str, str] | None,
                 keep_labels: list[str], start=None, end=None,
                 step_seconds: int = 60) -> DataFrame:
    """One value per series per step: the non-NaN sample with the greatest ts
    in each window ``[start + k*step, start + (k+1)*step)`` (at equal ts the
    greater value). By default the windows cover the whole table. Returns
    ``step_start, metric, <keep_labels...>, series, value``."""
    start_c = _ts(start) if start is not None else samples.select(F.min("ts")).scalar()
    end_c = (_ts(end) if end is not None
             else samples.select(F.max("ts")).scalar() + F.expr("INTERVAL 1 MICROSECOND"))
    picked = samples.filter(F.col("metric").isin(*metrics) & (F.col("ts") >= start_c)
                            & (F.col("ts") < end_c) & ~F.isnan("value"))
    picked = parse_samples(picked).filter(matches(matchers))
    step_us = int(step_seconds) * 1_000_000
    start_us = F.unix_micros(start_c)
    k = F.floor((F.unix_micros("ts") - start_us) / F.lit(step_us))
    picked = picked.withColumn("step_start", F.timestamp_micros(start_us + k * F.lit(step_us)))
    keys = ["step_start", "metric", *[label(n).alias(n) for n in keep_labels],
            series_text(F.col("metric"), F.col("labels")).alias("series")]
    return (picked.groupBy(*keys).agg(F.max(F.struct("ts", "value")).alias("_l"))
            .withColumn("value", F.col("_l.value")).drop("_l"))


def sum_by_step(samples: DataFrame, metric: str, matchers: dict[str, str] | None,
                by: list[str], value_name: str, start=None, end=None,
                step_seconds: int = 60) -> DataFrame:
    """Sum of the per-step series values of ``metric``, grouped by step and the
    ``by`` labels (missing labels as '')."""
    chosen = step_samples(samples, [metric], matchers, by, start, end, step_seconds)
    return chosen.groupBy("step_start", *by).agg(F.sum("value").alias(value_name))


def logical_topic_size(samples: DataFrame, env: str, start=None, end=None,
                       step_seconds: int = 60) -> DataFrame:
    """Per step and topic, the sum over partitions of summed log size divided
    by summed replica count; partitions lacking either, or with zero
    replicas, drop out."""
    chosen = step_samples(samples, ["kafka_log_size", "kafka_cluster_partition_replicascount"],
                          {"env": env}, ["topic", "partition"], start, end, step_seconds)
    per_part = (chosen.groupBy("step_start", "topic", "partition")
                .agg(F.sum(F.when(F.col("metric") == "kafka_log_size", F.col("value"))).alias("s"),
                     F.sum(F.when(F.col("metric") == "kafka_cluster_partition_replicascount",
                                  F.col("value"))).alias("r")))
    return (per_part.filter(F.col("s").isNotNull() & F.col("r").isNotNull() & (F.col("r") != 0))
            .groupBy("step_start", "topic").agg(F.sum(F.col("s") / F.col("r")).alias("size")))


def value_text(value: Column) -> Column:
    """Shortest decimal text; integral values without a fraction. Numbers of 1e18
    or more and those closer to zero than 1e-12 keep their exponent."""
    integral = (value == F.floor(value)) & (F.abs(value) < 1e18)
    # A double of less than 1e7 can have more decimals, a greater one more digits before them.
    wide = F.when(F.abs(value) < 1e7, value.cast("string").try_cast("decimal(38,30)").cast("string")
                  ).otherwise(value.cast("string").try_cast("decimal(38,18)").cast("string"))
    return (F.when(integral, value.cast("bigint").cast("string"))
            .when(F.abs(value).between(1e-12, 1e18), F.regexp_replace(wide, "0+$", ""))
            .otherwise(value.cast("string")))


def count_values(samples: DataFrame, metric: str, matchers: dict[str, str] | None,
                 start=None, end=None, step_seconds: int = 60) -> DataFrame:
    """How many series have each distinct per-step value."""
    chosen = step_samples(samples, [metric], matchers, [], start, end, step_seconds)
    return (chosen.groupBy("step_start", value_text(F.col("value")).alias("value_text"))
            .agg(F.count("*").alias("series")))


def label_values(samples: DataFrame, metric: str, label_name: str,
                 matchers: dict[str, str] | None = None) -> DataFrame:
    """Distinct values of one label among series of a metric that carry it."""
    parsed = parse_samples(samples.filter(F.col("metric") == metric))
    value = F.element_at(F.col("labels"), F.lit(label_name))
    return (parsed.filter(value.isNotNull() & matches(matchers))
            .select(value.alias("value")).distinct())


def up_samples(samples: DataFrame) -> DataFrame:
    """Scrape health: one non-NaN 'up' sample per (instance, ts)."""
    parsed = parse_samples(samples.filter((F.col("metric") == "up") & ~F.isnan("value")))
    return (parsed.select(label("instance").alias("instance"), label("env").alias("env"),
                          "ts", "value")
            .dropDuplicates(["instance", "ts"]))


def down_alerts(samples: DataFrame) -> DataFrame:
    """Alert episodes: runs of two or more consecutive 'up == 0' samples of an
    instance. Fires at the run's second sample, resolves at the next (non-zero)
    sample, and stays open (null) when the run reaches the last sample.

    Windows are per instance; an instance yields one sample per scrape, so
    its history is small next to the tables it monitors.
    """
    from pyspark.sql import Window
    up = up_samples(samples)
    w = Window.partitionBy("instance").orderBy("ts")
    down = F.col("value") == 0
    runs = (up.withColumn("_down", down)
            .withColumn("_prev", F.lag("_down").over(w))
            .withColumn("_next_ts", F.lead("ts").over(w))
            .withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("_down")),
                                       1).otherwise(0))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    in_run = Window.partitionBy("instance", "_run").orderBy("ts")
    episodes = (runs.filter("_down")
                .withColumn("_rn", F.row_number().over(in_run))
                .groupBy("instance", "_run")
                .agg(F.min("ts").alias("started_at"),
                     F.min(F.when(F.col("_rn") == 2, F.col("ts"))).alias("fired_at"),
                     F.max_by("_next_ts", "ts").alias("resolved_at"),
                     F.min_by("env", "ts").alias("env"),
                     F.count("*").alias("_n")))
    return (episodes.filter(F.col("_n") >= 2)
            .select("instance", "started_at", "fired_at", "resolved_at", "env",
                    F.lit("critical").alias("severity"),
                    F.concat(F.lit("Service "), F.col("instance"), F.lit(" is down.")).alias("message")))


def scrape_availability(samples: DataFrame) -> DataFrame:
    """Share of successful scrapes per instance and UTC hour."""
    up = up_samples(samples)
    return (up.groupBy("instance", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("scrapes"),
                 F.count(F.when(F.col("value") == 1, 1)).alias("up_scrapes"))
            .withColumn("availability", F.col("up_scrapes") / F.col("scrapes")))


def series_rollup(samples: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Downsample every series to fixed windows (aligned to the epoch): count,
    min, max, mean and last value of its distinct non-NaN samples."""
    parsed = parse_samples(samples.filter(~F.isnan("value")))
    s = (parsed.select(series_text(F.col("metric"), F.col("labels")).alias("series"), "ts", "value")
         .dropDuplicates(["series", "ts"]))
    width_us = int(width_seconds) * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(width_us)) * F.lit(width_us))
    return (s.groupBy("series", start.alias("window_start"))
            .agg(F.count("*").alias("samples"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
                 F.max_by("value", "ts").alias("last_value")))
