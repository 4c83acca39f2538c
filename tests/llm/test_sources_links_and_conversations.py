"""Source audit, Jaccard join and conversation trie against brute force, on small invented rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelnet.llm import divergence, html_text, jaccard_join, prefix_trie


def words(seed: float, n: int, letters: str = "abé") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.mark.parametrize("top", [200, 3])
def test_source_audit_equals_sql(spark, top):
    rows = [(" ".join(words(i, 30 + i % 7)), ["en", None, "de"][i % 3], ["x", "y", None, "x", "z", ""][i % 6]) for i in range(40)]
    rows += [(None, "en", "only nulls"), ("A1b-É é", "fr", "few terms"), ("", "fr", "x")] + rows[:2]
    schema = "text string, lang string, source string, found int, n int, value int"
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], schema)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = con.execute(divergence.SOURCE_DIVERGENCE_SQL.replace("rank <= 200", f"rank <= {top}")).fetchall()
    assert {w[2] for w in want} == {"pair", "term"} and any(w[4] == 0 for w in want)
    assert sorted(map(tuple, divergence.audit_sources(docs, top=top).collect())) == sorted(want)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_of_very_frequent_terms_are_exact():
    count, size = 4 * 10 ** 14 + 7, 9 * 10 ** 14 + 1
    assert divergence.shares(np.array([count, 0]), np.array([size, 7])).tolist() == [1 + 10 ** 9 * (count + 1) // size, 1 + 10 ** 9 // 7]


@pytest.mark.parametrize("few,bucket,leaders", [(jaccard_join.FEW, jaccard_join.BUCKET_SIGNATURES, jaccard_join.LEADERS), (2, 2000, 1), (2, 2000, 0)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, few, bucket, leaders):
    """Edits of edits, texts around the smallest sizes, and texts that share a passage only."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rng, shared = random.Random(3), words(9, 30, "xyz")
    texts: list[str | None] = [None, "", " \t", "One", "one", "one two", "ONE  two", "É", "é"]
    for n in (5, 6, 8, 9, 12, 40, 120):
        known = [words(n, n, "abcdefgh")]
        for _ in range(12):
            edited = list(rng.choice(known))
            edited[rng.randrange(len(edited)):][:1] = words(rng.random(), rng.randint(0, 2), "abcdefgh")
            known.append(edited)
        texts += [" ".join(k) for k in known]
    texts += [" ".join(words(100 + i, 4, "mnopq") + shared + words(200 + i, i % 5, "mnopq")) for i in range(30)]
    rows = [(i, t, 1, 2) for i, t in enumerate([*texts, *texts[20:25]])]
    rng.shuffle(rows)

    sets, parent = {}, {}
    for i, t, *_ in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i], parent[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set(), i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}

    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, n int").repartition(3)
    found = jaccard_join.join_similar(docs, few=few, bucket_signatures=bucket, leaders=leaders)
    got = {r.doc_id: (r.n_shingles, r.doc_id if r.component_id is None else r.component_id) for r in
           docs.withColumn("text_key", jaccard_join.text_key(docs.text)).join(found, "text_key").collect()}
    assert got == {i: (len(sets[i]), parent[i]) for i in sets}
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_crowds_that_share_sets_meet_at_the_most_frequent_signature(spark):
    """Otherwise a large group falls into many crowds, and its sets are sent once for each two of them."""
    crowds = [(sign, i) for sign, members in ((1, range(20)), (2, range(15, 27)), (3, range(26, 36)), (4, range(50, 60))) for i in members]
    homes = {r.set_id: r.home for r in jaccard_join._homes(spark.createDataFrame(crowds, "signature long, set_id long")).collect()}
    assert homes == {i: 1 for i in range(27)} | {i: 2 for i in range(27, 36)} | {i: 4 for i in range(50, 60)}


def test_links_of_loose_copies_join_what_brute_force_joins():
    rng, base = random.Random(5), words(5, 90, "abcdefgh")
    copies = [[rng.choice("xyz") + w if rng.random() < i % 8 / 100 else w for w in base] for i in range(120)] + [words(i, 30, "abcdefgh") for i in range(5)]
    sets = [{tuple(c[k:k + 5]) for k in range(len(c) - 4)} for c in copies]
    side = np.arange(len(copies)) % 2
    want = [[a, b] for a in range(0, len(sets), 2) for b in range(1, len(sets), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = jaccard_join.links_between(pa.array([" ".join(c) for c in copies]), np.arange(len(copies)), side).tolist()

    def joined(links: list[list[int]]) -> list[int]:
        of = list(range(len(copies)))
        for a, b in links:
            of = [min(of[a], of[b]) if x in (of[a], of[b]) else x for x in of]
        return of

    assert len(want) > 2 * len(copies) and len(set(joined(want))) > 5
    assert all(link in want for link in found) and joined(found) == joined(want)
    assert len(found) == len(copies) - len(set(joined(want)))  # all pairs would grow with the square of the group


def trie(convs: dict[int, list[tuple]]) -> list[tuple]:
    """Every node of the trie, by listing all members of every prefix."""
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    out = []
    for node, of in members.items():
        below = [k for k in members if k[:len(node)] == node]
        children = [k for k in below if len(k) == len(node) + 1]
        leaves = [k for k in below if not any(b[:len(k)] == k and b != k for b in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        ends = ",".join(str(c) for c in of if len(convs[c]) == len(node))
        out.append((of[0], len(node), members[node[:-1]][0] if node else None, len(of), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 60, 9])
def test_conversation_trie_equals_brute_force(spark, shard_turns):
    """Invented turns with few different texts, so that many conversations begin alike; some ids and turns are missing."""
    rng, rows = random.Random(1), []
    for c in range(70):
        if c not in (5, 20, 21):
            rows += [(c, t if t else None, rng.choice(["user", None]), rng.choice(["a", "é", None])) for t in range(rng.choice([1, 2, 3, 9, 40]))]
    rows += [(200 + c, t, "user", "same") for c in range(30) for t in range(3)]
    own = defaultdict(list)
    for c, _, role, text in rows:
        own[c].append((role or "", text or ""))
    built = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        built[c] = own.get(c - c % 5, [])[:h] + own[c][h:]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, id int")
    convs = prefix_trie.share_beginnings(prefix_trie.conversation_turns(turns))
    got = prefix_trie.prefix_nodes(convs, shard_turns)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == trie(built)
    assert prefix_trie.conversation_tree(turns.limit(0)).count() == 0


@pytest.mark.parametrize("page,text", [
    ("<head><title>t</title>Hello <b>x</b>", "Hello x"), ("<head> <title>t</title> <p>a", "a"), ("<table><td>a<tr><td>b</table>", "a\nb"),
    ("<table><tr><td>a<td>b<tbody><tr><td>c</table>d", "a  b\nc\n\nd"), ("<table><tr><td>a<table><tr><td>x<tr><td>y</table><td>b</table>", "a  b\n\nx\ny")])
def test_text_outside_its_proper_place_stays(page, text):
    assert html_text.render(page) == text


def test_deep_nesting_takes_time_in_proportion():
    took = []
    for n in (20_000, 80_000):
        began = time.process_time()
        assert html_text.render("<div>" * n + "x") == "x"
        took.append(time.process_time() - began)
    assert took[1] < 10 * took[0]
