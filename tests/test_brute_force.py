"""Jobs without a SQL statement agree with plain Python over the same rows."""

import json
import statistics
import tempfile
from collections import Counter, defaultdict
from shopstream.plans import catalog_jobs
from shopstream.plans.inputs import accepted_rows
from shopstream.sources import topics as T
from shopstream.sources.tables import read_table


def expected_personal_offers(events):
    counts, found, first, shoppers = Counter(), defaultdict(set), {}, defaultdict(set)
    for e in events:
        user, product = e.username.lower(), (e.category, e.product_name, e.store_id)
        counts[user, e.category] += 1
        found[user].add(product)
        shoppers[product].add(user)
        first[user] = min(first.get(user, (e.path, e.line_no, e.username)),
                          (e.path, e.line_no, e.username))
    rows = set()
    for user in found:
        favourite = min((-n, c) for (u, c), n in counts.items() if u == user)[1]
        offered = sorted((-len(s), *p[1:]) for p, s in shoppers.items()
                         if p[0] == favourite and p not in found[user])[:5]
        rows |= {(first[user][2], i + 1, favourite, name, store, -n)
                 for i, (n, name, store) in enumerate(offered)}
    return rows


def expected_reads(records, reads):
    """Answer the reads one after the other, each from where the last one got."""
    position, rows = {}, set()
    for r in sorted(reads, key=lambda r: (r.received_at, r.request_id)):
        seen = {}
        for x in records:
            if x.timestamp <= r.received_at:
                seen[x.partition] = max(seen.get(x.partition, -1), x.offset)
        for x in records:
            if position.get(x.partition, -1) < x.offset <= seen.get(x.partition, -1):
                rows.add((x.partition, x.offset, r.request_id))
        position = {p: max(position.get(p, -1), seen.get(p, -1)) for p in {*position, *seen}}
    return rows


def test_catalog_freshness(spark, sf01):
    received = {r.seq: r.received_at for r in read_table(spark, sf01, "product_feed").collect()}
    versions = defaultdict(set)
    for r in read_table(spark, sf01, "catalog_snapshot").collect():
        versions[r.product_id, r.store_id].add(r.seq)
    accepted = accepted_rows(spark, sf01).select("product_id", "store_id", "seq").collect()
    for r in accepted:
        versions[r.product_id, r.store_id].add(r.seq)
    commits = sorted((r.through_seq, r.committed_at)
                     for r in read_table(spark, sf01, "catalog_commits").collect() if r.committed_at)
    lags = defaultdict(list)
    for r in accepted:
        commit = next((c for c in commits if c[0] >= r.seq), None)
        if commit and r.seq == max(s for s in versions[r.product_id, r.store_id] if s <= commit[0]):
            lags[r.store_id].append((commit[1] - received[r.seq]).total_seconds())
    got = {r.store_id: (r.records, round(r.median_lag_seconds, 4), round(r.max_lag_seconds, 4))
           for r in catalog_jobs.catalog_freshness(spark, sf01).collect()}
    assert got == {s: (len(x), round(statistics.median(x), 4), round(max(x), 4))
                   for s, x in lags.items()}


def test_category_backtest(spark, sf01):
    rows = catalog_jobs.category_backtest(spark, sf01).collect()
    filed = [r for r in rows if r.category is not None]
    assert all(r.suggested for r in rows) and len(filed) < len(rows)
    assert sum(r.category == r.suggested for r in filed) > 0.85 * len(filed)


def as_text(df):
    return Counter(json.dumps(r.asDict(True), sort_keys=True) for r in df.collect())
