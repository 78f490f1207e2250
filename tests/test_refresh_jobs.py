"""Jobs that carry stored results on, against results worked out from all rows."""

from collections import defaultdict

import pytest

from rankkit.plans import comment_jobs
from rankkit.sources.tables import table


def ranked(links, start):
    """Ranks after the first round in which every page moved by less than 0.1."""
    targets, pages = defaultdict(list), {page for link in links for page in link}
    for src, dst in links:
        targets[src].append(dst)
    rank = {page: start.get(page, 1.0) for page in pages}
    for rounds in range(1, 101):
        inflow = defaultdict(float)
        for src, found in targets.items():
            for dst in found:
                inflow[dst] += rank[src] / len(found)
        new = {page: 0.15 + 0.85 * inflow[page] for page in pages}
        settled = all(abs(new[page] - rank[page]) < 0.1 for page in pages)
        rank = new
        if settled:
            break
    return rank, rounds, settled


def monthly(links):
    """All months worked out in memory, from (src, dst, month) rows."""
    out, before = {}, {}
    for month in sorted({m for *_, m in links}):
        rank, rounds, settled = ranked({(s, d) for s, d, m in links if m <= month}, before)
        out |= {(month, url): (r, before.get(url), rounds, settled) for url, r in rank.items()}
        before = rank
    return out


def as_dict(df):
    return {(r.month, r.url): (r["rank"], r.prev_rank, r.iterations, r.converged) for r in df.collect()}


def test_folded_term_counts_equal_those_of_current_comments(spark, tables):
    counts = defaultdict(dict)
    for r in comment_jobs.comment_term_frequency(spark, tables).collect():
        counts[r.comment_id][r.term] = r.tf
    want = {r.comment_id: (r.update_ts, counts[r.comment_id])
            for r in comment_jobs.comment_latest_versions(spark, tables).collect()}
    got = comment_jobs.incremental_term_stats_compaction(spark, tables)
    assert got.columns == ["comment_id", "update_ts", "terms"]
    rows = got.collect()
    assert len(rows) == len(want) and {r.comment_id: (r.update_ts, r.terms) for r in rows} == want
