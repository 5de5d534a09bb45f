"""Search path jobs: bulk answers, find events and search analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import catalog as C
from shopstream.operators import offers as O
from shopstream.operators import search as S
from shopstream.operators.ranking import global_rank, top_n_per_group
from shopstream.plans.inputs import accepted_rows, catalog, day
from shopstream.session import new_run_dir, work_dir
from shopstream.sources import event_log as L
from shopstream.sources import versioned
from shopstream.sources.tables import read_table


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.prepare_searches(read_table(spark, tables_dir, "search_log"))


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged search answered against the stored catalog, with
    ``searched_at`` kept."""
    return S.search_products(searches(spark, tables_dir), catalog(spark, tables_dir))


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged search answered against the stored catalog."""
    return search_results(spark, tables_dir).select(
        "seq", "username", "term", "status", "product_id", "store_id", "name")


def find_product(spark: SparkSession, tables_dir: str, term: str = "velora s") -> DataFrame:
    """The first stored product whose name matches one term."""
    from shopstream.schemas import CATALOG_FIELDS
    return S.find_product(catalog(spark, tables_dir), term).select(*CATALOG_FIELDS)


def find_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find events of the logged searches against the stored catalog."""
    return S.find_events(search_results(spark, tables_dir), catalog(spark, tables_dir)).select(
        "seq", "username", "product_name", "brand", "category", "price", "tags",
        "specifications", "store_id")


def successful_searches_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many successful searches each shopper made, against the catalog
    built from moderated, valid submissions: the flagship query, touching
    moderation, the catalog, search, find events and offers."""
    work_dir(spark)
    # Written once to the checkpoint folder: both the search and the
    # find-event join read it instead of repeating the moderation pipeline.
    built = C.latest_products(accepted_rows(spark, tables_dir)).checkpoint()
    results = S.search_products(searches(spark, tables_dir), built)
    events = S.find_events(results, built)
    return O.user_offers(events, "seq")


def _log(spark: SparkSession, root: str | None, batch_id: str | None) -> tuple[str, str]:
    """The log's folder and the batch to write; a log that exists already needs
    a batch id, as one batch must not replace another."""
    if root and batch_id is None:
        raise ValueError("landing events in an existing log needs a batch_id")
    return root or new_run_dir(spark, "event_log"), batch_id or "0"


def append_event_log(spark: SparkSession, tables_dir: str, log_root: str | None = None,
                     batch_id: str | None = None) -> DataFrame:
    """Land the find events of the logged searches in the event log and read
    the landed events back. ``batch_id`` names the searches: landing the same
    again replaces them, other batches stay."""
    root, batch_id = _log(spark, log_root, batch_id)
    events = S.find_events(search_results(spark, tables_dir), catalog(spark, tables_dir))
    L.append_event_log(events, root, batch_id)
    return L.read_event_log(spark, root)


def search_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of searches by outcome."""
    return (search_results(spark, tables_dir).groupBy(day("searched_at"), "status")
            .agg(F.count("*").alias("searches")))


def _valid_term_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (search_results(spark, tables_dir).filter(F.col("status") != S.INVALID)
            .withColumn("term_key", F.lower("term")))


def top_search_terms_daily(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent (lower-cased) terms per day and how many of those
    searches found a product."""
    counts = (_valid_term_groups(spark, tables_dir)
              .groupBy(day("searched_at"), F.col("term_key").alias("term"))
              .agg(F.count("*").alias("searches"),
                   F.count(F.when(F.col("status") == S.FOUND, 1)).alias("found")))
    ranked = top_n_per_group(counts, ["day"], [F.col("searches").desc(), F.col("term").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "term", "searches",
                         "found")


def zero_result_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms (lower-cased) tried but never found, how often, and when last."""
    return (_valid_term_groups(spark, tables_dir).groupBy(F.col("term_key").alias("term"))
            .agg(F.count("*").alias("searches"),
                 F.count(F.when(F.col("status") == S.FOUND, 1)).alias("_found"),
                 F.max("searched_at").alias("last_searched_at"))
            .filter(F.col("_found") == 0).drop("_found"))


def top_found_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per category, the n products most often found by named shoppers."""
    cat = catalog(spark, tables_dir)
    events = S.find_events(search_results(spark, tables_dir), cat, keep_product_id=True)
    counts = (events.groupBy("category", "product_id", "store_id")
              .agg(F.count("*").alias("finds")))
    ranked = top_n_per_group(counts, ["category"],
                             [F.col("finds").desc(), F.col("product_id"), F.col("store_id")], n)
    names = cat.select("product_id", "store_id", "name")
    return (ranked.join(names, ["product_id", "store_id"])
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                    "store_id", "name", "finds"))


def _search_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "search_log").dropDuplicates(["seq"])
            .select(day("searched_at"), F.coalesce("username", F.lit("")).alias("username")))


def shopper_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily searches, named searches and distinct shoppers."""
    named = F.col("username") != ""
    return (_search_days(spark, tables_dir).groupBy("day")
            .agg(F.count("*").alias("searches"), F.count(F.when(named, 1)).alias("named"),
                 F.countDistinct(F.when(named, F.lower("username"))).alias("shoppers")))


def approx_distinct_shoppers_daily(spark: SparkSession, tables_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Distinct shoppers per day from a HyperLogLog++ sketch (relative
    standard deviation ``rsd``): mergeable partial sketches, constant memory
    per day however long the history."""
    named = F.col("username") != ""
    return (_search_days(spark, tables_dir).groupBy("day")
            .agg(F.approx_count_distinct(F.when(named, F.lower("username")), rsd)
                 .alias("shoppers")))


def approx_top_terms(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most searched (cut, lower-cased, non-empty) terms over the whole
    log. Counts are exact: a partial aggregate per task, one shuffle of the
    distinct terms, then a per-task top-n merged into one small sort, which is
    within any error bound an approximate summary would allow."""
    terms = (searches(spark, tables_dir).filter(F.col("term") != "")
             .select(F.lower("term").alias("term")))
    counts = terms.groupBy("term").agg(F.count("*").alias("searches"))
    order = [F.col("searches").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(n)
    return global_rank(top, order).select(F.col("rank").cast("int").alias("rank"), "term", "searches")


def search_request_job(spark: SparkSession, tables_dir: str, log_root: str | None = None,
                       batch_id: str | None = None) -> DataFrame:
    """The search path: raw search requests answered against one snapshot of
    the stored catalog; found searches by named shoppers land in the event
    log under the lower-cased username. Only the user name is taken from
    the credentials."""
    from shopstream.sources import http as H
    root, batch_id = _log(spark, log_root, batch_id)
    # The parsed requests (user name and term only) are landed first: the run
    # keeps a record of what it answered, and the search reads a plain table.
    staged = f"{new_run_dir(spark, 'search_requests')}/parsed"
    versioned.write_once(H.ingest_search_requests(read_table(spark, tables_dir, "http_requests")),
                         staged)
    requests = spark.read.parquet(staged)
    cat = catalog(spark, tables_dir)
    results = S.search_products(requests.withColumn("seq", F.col("request_id")), cat)
    L.append_event_log(S.find_events(results, cat), root, batch_id)
    return results.select(F.col("seq").alias("request_id"), "username", "term", "status",
                          "product_id", "store_id", "name")
