"""Hand-worked cases: track records, paths between people, phrases, names, revisions and file changes."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelnet.operators import careers, iterative as it, phrases
from reelnet.operators import corpus as cor
from reelnet.operators import text as tx
from reelnet.plans import text_jobs

FILMS = [(1, 2000, 4.0), (2, 2001, 8.0), (3, 2001, None), (4, 2002, 1.0), (5, None, 9.0), (6, 2003, float("nan")), (7, 2004, 2.0)]
CREDITS = [(1, 10), (1, 10), (1, 11), (2, 10), (3, 11), (4, 10), (4, 11), (4, 12), (5, 12), (6, 12), (7, 12), (99, 12)]


def records(spark, films):
    f = spark.createDataFrame(films, "film_id long, year int, rating double")
    c = spark.createDataFrame(CREDITS, "film_id long, person_id long")
    return {r.film_id: tuple(r)[1:] for r in careers.cast_track_record(f, c).collect()}


def test_track_record_counts_earlier_years_only(spark):
    got = records(spark, FILMS)
    assert got[1] == (2, 2, 0, None)
    assert got[2] == (1, 0, 1, 4.0) and got[3] == (1, 0, 1, 4.0)
    # Person 10 has films 1 and 2 (mean 6), person 11 films 1 and 3 (mean 4, one unrated), person 12 none with a year.
    assert got[4] == (3, 1, 4, 5.0)
    assert got[7] == (1, 0, 2, 1.0) and 5 not in got
    # Other ratings in 2002 and later, or a further film of that year, leave the record of film 4 as it was.
    later = [(i, y, 10.0 if y and y >= 2002 else r) for i, y, r in FILMS] + [(99, 2002, 7.0)]
    assert records(spark, later)[4] == got[4]


def test_paths_between_equal_breadth_first_search(spark):
    rng = random.Random(2)
    for n, m in ((12, 14), (30, 34), (9, 20)):
        links = {tuple(sorted(rng.sample(range(n), 2))) for _ in range(m)}
        near = defaultdict(set)
        for a, b in links:
            near[a].add(b)
            near[b].add(a)

        def search(a, b):
            level, seen, hops = {a: 1.0}, {a}, 0
            while level and b not in level:
                step = defaultdict(float)
                for x, k in level.items():
                    for y in near[x] - seen:
                        step[y] += k
                seen |= set(step)
                level, hops = step, hops + 1
            return (hops, level[b]) if level else (None, 0.0)

        pairs = [(a, b) for a, b in combinations(range(n), 2) if (a + b) % 3 == 0] + [(5, 1), (3, 3), (3, 3), (0, 777)]
        got = it.shortest_paths_between(spark.range(n).withColumnRenamed("id", "node_id"), spark.createDataFrame(sorted(links), "u long, v long"),
                                        spark.createDataFrame(pairs, "source long, target long")).collect()
        assert len(got) == len(set(pairs))
        for r in got:
            assert (r.distance, r.n_paths) == (search(r.source, r.target) if r.target != 777 else (None, 0.0)), (r, links)


def test_harmonic_estimates_are_close(spark):
    # A star of 3,000 links around node 0, a path 0-5000-5001, and an isolated node.
    links = spark.range(1, 3001).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v")).union(
        spark.createDataFrame([(0, 5000), (5000, 5001)], "u long, v long"))
    nodes = spark.range(3001).union(spark.createDataFrame([(5000,), (5001,), (9999,)], "id long")).withColumnRenamed("id", "node_id")
    got = {r.node_id: r.harmonic for r in it.approx_harmonic(nodes, links).collect()}
    assert got[9999] == 0.0 and len(got) == 3004
    for node, exact in ((0, 3001.5), (1, 1 + 3000 / 2 + 1 / 3), (5000, 2 + 3000 / 2), (5001, 1 + 1 / 2 + 3000 / 3)):
        assert got[node] == pytest.approx(exact, rel=0.1)


def test_phrases_equal_a_count_without_the_shortcut(spark):
    rng = random.Random(4)
    docs = [(i, "xy"[i % 2], float(i % 7), [rng.choice("aabcdé") for _ in range(rng.randint(0, 25))]) for i in range(25)]
    docs.append((99, "x", 3.0, ["a", "b"]))
    mean = {c: sum(r for _, k, r, _ in docs if k == c) / sum(k == c for _, k, _, _ in docs) for c in "xy"}
    want = {}
    for n in (1, 2, 3):
        holds = defaultdict(list)
        for _, c, r, t in docs:
            for term in {" ".join(t[i:i + n]) for i in range(len(t) - n + 1)}:
                holds[term].append((r, mean[c]))
        want |= {(t, n): (len(h), sum(r for r, _ in h) / len(h), sum(e for _, e in h) / len(h)) for t, h in holds.items() if len(h) >= 5}
    df = spark.createDataFrame(docs, "film_id long, category string, rating double, tokens array<string>")
    got = {(r.term, r.n_words): tuple(r)[2:] for r in phrases.success_vocabulary(df).collect()}
    assert set(got) == set(want) and {n for _, n in want} == {1, 2, 3}
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_phrases_are_exchanged_as_sums_only(spark):
    docs = spark.createDataFrame([(i, "x", 1.0, ["a", "b", "a"]) for i in (1, 2, 2, 3)], "film_id long, category string, rating double, tokens array<string>")
    found = phrases.success_vocabulary(docs, min_docs=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(term") == 3 and "Join" not in plan and "Window" not in plan
    assert {(r.term, r.n_films) for r in found.collect()} == {(t, 4) for t in ("a", "b", "a b", "b a", "a b a")}
    assert phrases.success_vocabulary(docs, min_docs=4).isEmpty()  # two rows of a film are one document


def test_names_are_told_apart_by_credits(spark):
    cited = spark.createDataFrame([(1, "Ann Lee"), (1, "Ann Lee"), (1, "Bo Roe"), (1, "New York"), (2, "Ann Lee"), (2, "Bo Roe"), (2, "Zoé Ray"), (3, "Ann Lee")],
                                  "film_id long, name string")
    persons = spark.createDataFrame([(1, " ann lee"), (2, "ANN LEE"), (3, "Bo Roe"), (4, "Zoe Ray"), (5, None)], "person_id long, name string")
    credits = spark.createDataFrame([(1, 2), (1, 2), (1, 4), (3, 1), (3, 2)], "film_id long, person_id long")
    got = {(r.film_id, r.name): (r.person_id, r.credited, r.n_people) for r in cor.resolve_names(cited, persons, credits).collect()}
    assert got == {(1, "Ann Lee"): (2, True, 2), (1, "Bo Roe"): (3, False, 1), (2, "Ann Lee"): (None, False, 2), (2, "Bo Roe"): (3, False, 1),
                   (2, "Zoé Ray"): (4, False, 1), (3, "Ann Lee"): (None, True, 2)}


def test_revision_changes_by_hand(spark):
    rows = [(1, 3, ["a", "b", "a"]), (1, 7, ["a", "c"]), (1, 9, []), (1, 12, None), (1, 20, ["b"]), (2, 5, ["a"])]
    got = cor.revision_changes(spark.createDataFrame(rows, "film_id long, revision long, tokens array<string>"), "film_id", "revision", "tokens")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 3, None, 3, 3, 0), (1, 7, 3, 2, 1, 2), (1, 9, 7, 0, 0, 2), (1, 12, 9, 0, 0, 0), (1, 20, 12, 1, 1, 0), (2, 5, None, 1, 1, 0)], key=str)


def test_words_of_revisions_are_dealt_among_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(cor, "TASK_WORDS", 10)
    revisions = spark.createDataFrame([(1, r, ["a", "b"] * 50 + ["c"] * r) for r in range(1, 4)], "film_id long, revision long, tokens array<string>")
    got = cor.revision_changes(revisions, "film_id", "revision", "tokens")
    assert "revision" in (plan := got._jdf.queryExecution().executedPlan().toString()) and ", 61), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, got.collect())) == [(1, 1, None, 101, 101, 0), (1, 2, 1, 102, 1, 0), (1, 3, 2, 103, 1, 0)]


def test_every_sync_action(spark):
    none = "Plot not found."
    wanted = spark.createDataFrame([("A", 2000, s, c) for s, c in (("new", "x"), ("same", "They ''sail''."), ("fill", "x"), ("gone", none), ("other", "x"), ("none", none))],
                                   "category string, year int, slug string, content string")
    day = lambda d: datetime(2024, 1, d)
    stored = spark.createDataFrame([
        ("A", 2000, "same", "They sail.\n\n", "r/same", day(2)), ("A", 2000, "same", "old", "a/same", day(1)), ("A", 2000, "fill", none + "\n", "r/fill", day(1)),
        ("A", 2000, "gone", "x", "r/gone", day(1)), ("A", 2000, "other", "y", "b/other", day(1)), ("A", 2000, "other", "x", "r/other", day(1)),
        ("A", 2000, "none", none, "r/none", day(1)), ("A", 2001, "new", "x", "r/extra", day(1))],
        "category string, year int, slug string, content string, path string, modified_at timestamp_ntz")
    got = {(r.year, r.slug): (r.action, r.path) for r in cor.sync_actions(wanted, stored).collect()}
    assert got == {(2000, "new"): ("add", None), (2000, "same"): ("keep", "r/same"), (2000, "fill"): ("fill", "r/fill"), (2000, "gone"): ("lost", "r/gone"),
                   (2000, "other"): ("rewrite", "b/other"), (2000, "none"): ("keep", "r/none"), (2001, "new"): ("remove", "r/extra")}


def test_films_belong_to_most_of_their_cast(spark, monkeypatch):
    credits = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 9)], "film_id long, person_id long")
    people = spark.createDataFrame([(1, 5), (2, 7), (3, 7)], "person_id long, community long")
    assert dict(map(tuple, text_jobs.film_communities(credits, people).collect())) == {1: 7, 2: 5}
    # The best terms stay the same where totals are too many to broadcast.
    counts = spark.createDataFrame([(g, t, g + len(t)) for g in range(6) for t in ("a", "bb", f"c{g}")], "community long, term string, count long")
    small = tx.top_terms(counts, "community", 2).collect()
    monkeypatch.setattr(tx, "GROUP_BROADCAST_ROWS", 0)
    assert sorted(tx.top_terms(counts, "community", 2).collect()) == sorted(small)
