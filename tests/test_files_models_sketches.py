"""Folder round trip, near duplicates against brute force, sketch error bounds, model
quality on held-out films, and physical-plan checks."""

import itertools
import math
import os
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from reelnet.operators import near_duplicates
from reelnet.operators.corpus import plot_corpus
from reelnet.operators.near_duplicates import near_duplicate_groups
from reelnet.plans import cast_jobs, corpus_jobs, export_jobs, graph_jobs, model_jobs, text_jobs
from reelnet.sources import plot_folder
from reelnet.sources.plot_folder import fit_name, read_plot_folder, write_plot_folder


def test_plot_folder_round_trip(spark):
    base = tempfile.mkdtemp(prefix="folder-") + "/export root"
    long_slug = "W" * 300
    # Invented file rows covering awkward names and contents.
    rows = [("plot texts/Horror/2001/__Echo__.txt", "Two (Ab Cd) run.\n\n"),
            ("plot texts/Horror/2004/2046.txt", "digits only name"),
            ("plot texts/Mix/2012/Empty.txt", ""),
            ("plot texts 02/Comedy/2020/No_Newline.txt", "Plot not found."),
            (f"plot texts/Comedy/2020/{long_slug}.txt", "long name"),
            ("plot texts/Comedy/1899/Old.txt", "too old"),
            ("plot texts/Comedy/Notes.txt", "no year folder")]
    df = spark.createDataFrame(rows, "path string, content string")
    write_plot_folder(df, base)
    back = read_plot_folder(spark, base)
    got = {r.path: (r.content, r.n_bytes) for r in back.collect()}
    short = fit_name(f"plot texts/Comedy/2020/{long_slug}.txt", 255)
    want = {p: (c, len(c.encode())) for p, c in rows}
    want[short] = want.pop(f"plot texts/Comedy/2020/{long_slug}.txt")
    assert got == want
    assert len(short.rsplit("/", 1)[1].encode()) <= 255
    docs, bad = plot_corpus(back)
    assert {r.path: r.reason for r in bad.collect()} == {
        "plot texts/Comedy/1899/Old.txt": "year not 1900-2099",
        "plot texts/Comedy/Notes.txt": "not <root>/<category>/<year>/<slug>.txt"}
    statuses = {r.slug: (r.status, r.text) for r in docs.collect()}
    assert statuses["No_Newline"] == ("missing", None) and statuses["Empty"] == ("empty", "")
    only = plot_corpus(back, categories=["Horror"], years=[2004])[0].collect()
    assert [r.slug for r in only] == ["2046"]


def test_write_plot_files_reads_back(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = tempfile.mkdtemp(prefix="export-") + "/with space"
    report = export_jobs.write_plot_files(spark, root, base=base)
    files = export_jobs.read_plot_files(spark, base)
    n = files.count()
    assert n == report.agg(F.sum("n_files")).first()[0]
    expected = export_jobs.plot_files_to_write(
        spark.read.parquet(f"{root}/films.parquet"), spark.read.parquet(f"{root}/genre_listings.parquet"),
        spark.read.parquet(f"{root}/wiki_pages.parquet"))
    want = {r.path: r.content for r in expected.collect()}
    assert any(len(path.rsplit("/", 1)[1]) > 255 for path in want)
    got = {r.path: r.content for r in files.collect()}
    assert got == want and os.listdir(base) == ["plot texts"]
    missing = report.agg(F.sum("n_missing")).first()[0]
    assert missing == sum(1 for c in got.values() if c == "Plot not found.")


def test_files_are_dealt_into_partitions_of_bounded_size(tmp_path, monkeypatch):
    # Invented files: some in the base folder, more in one folder of a year.
    (tmp_path / "texts/Horror/2001").mkdir(parents=True)
    names = [f"{i}.txt" for i in range(5)] + [f"texts/Horror/2001/{i}.txt" for i in range(20)]
    for name in names:
        (tmp_path / name).write_text("x" * 100)
    monkeypatch.setattr(plot_folder, "PARTITION_BYTES", 4 * (100 + plot_folder.FILE_COST))
    reader = plot_folder.PlotFolderSource({"path": str(tmp_path)}).reader(plot_folder.FILE_SCHEMA)
    parts = [[row[0] for row in reader.read(part)] for part in reader.partitions()]
    assert max(map(len, parts)) == 4 and sorted(sum(parts, [])) == sorted(names)


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def _shingle_set(text):
    import regex
    toks = [t.lower() for t in regex.findall(r"\p{L}+", text)]
    if len(toks) < 3:
        return {" ".join(toks)} if toks else set()
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}


def test_near_duplicates_against_brute_force(spark):
    # Invented texts: a base, a one-word edit, an unrelated text, an exact copy and a blank.
    def word(i, prefix):
        return prefix + "".join(chr(97 + int(d)) for d in str(i))
    base = " ".join(word(i, "al") for i in range(200))
    edited = base.replace(word(100, "al"), "beta", 1)
    other = " ".join(word(i, "ga") for i in range(200))
    rows = [("a", base), ("b", edited), ("c", other), ("d", base), ("e", "")]
    df = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.keep_path, r.similarity) for r in near_duplicate_groups(df).collect()}
    assert set(got) == {"a", "b", "d"} and all(v[0] == "a" for v in got.values())
    truth = _jaccard(_shingle_set(base), _shingle_set(edited))
    assert truth > 0.9 and abs(got["b"][1] - truth) < 0.1 and got["d"][1] == 1.0


def test_models_beat_their_baselines(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ex = model_jobs.genre_examples(spark, root).filter(model_jobs.held_out())
    pred = model_jobs.genre_classifier(spark, root).join(ex, "film_id")
    acc = pred.select(F.avg((F.col("predicted") == F.col("category")).cast("double"))).first()[0]
    majority = ex.groupBy("category").count().agg(F.max("count")).first()[0] / ex.count()
    assert pred.count() == ex.count() and acc >= majority + 0.2
    films = spark.read.parquet(f"{root}/films.parquet").filter("rating IS NOT NULL")
    r = model_jobs.rating_model(spark, root).join(films, "film_id")
    held = films.filter(model_jobs.held_out()).count()
    st = r.agg(F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)), F.stddev_pop("rating")).first()
    assert r.count() == held and st[0] <= 0.95 * st[1]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_is_cleaned_and_tokenized_once_per_row(spark, data_dir):
    # The last step of the cleaning chain decodes '&amp;'; the tokenizer splits at \P{L}+.
    # Each must occur once in the plan: a filter on the status or an inferred emptiness
    # test pushed below the projection would copy the whole expression.
    root = f"{data_dir}/sf0.01"
    for job in (text_jobs.term_counts, text_jobs.bigram_counts, corpus_jobs.classify_documents,
                corpus_jobs.mention_counts, corpus_jobs.mention_network,
                corpus_jobs.mention_cast_reconciliation, corpus_jobs.duplicate_texts):
        plan = _plan(job(spark, root))
        assert plan.count("&amp;") <= 1, job.__name__
    plan = _plan(text_jobs.term_counts(spark, root))
    assert plan.count(r"\P{L}+") == 1


def test_near_copies_survive_a_third_text_that_resembles_one_of_them(spark):
    # Invented texts: "a" shares its first 130 words with "b", and "c" is "b" with a word added.
    def word(i, prefix):
        return prefix + "".join(chr(97 + int(d)) for d in str(i))
    base = [word(i, "al") for i in range(200)]
    half = base[:130] + [word(i, "ga") for i in range(70)]
    rows = [("a", " ".join(half)), ("b", " ".join(base)), ("c", " ".join(base + ["end"]))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {(r.path, r.keep_path) for r in got} == {("b", "b"), ("c", "b")}


def test_every_two_texts_of_a_bucket_are_compared(spark, monkeypatch):
    # Invented texts: each changes a few words of the one before, so that only neighbours are alike.
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfghk" for b in "aeiou" for c in "lmnrst"]
    text, rows = rng.choices(words, k=120), []
    for key in rng.sample(range(100, 200), 40):
        text = list(text)
        for at in rng.sample(range(len(text)), 3):
            text[at] = rng.choice(words)
        rows.append((str(key), " ".join(text)))
    df = spark.createDataFrame(rows, "path string, text string")
    sig = {r._key: r._sig for r in near_duplicates.signatures(df, "path", "text", 4).collect()}
    group = {key: key for key in sig}
    for a, b in itertools.combinations(sorted(sig), 2):
        same = [x == y for x, y in zip(sig[a], sig[b])]
        if sum(same) >= 3 and (all(same[:2]) or all(same[2:])):
            old, new = sorted((group[a], group[b]))[::-1]
            group = {key: new if g == old else g for key, g in group.items()}
    sizes = Counter(group.values())
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    got = near_duplicate_groups(df, threshold=0.75, bands=2, rows=2).collect()
    assert {r.path: r.keep_path for r in got} == {key: g for key, g in group.items() if sizes[g] > 1}


def test_jobs_write_their_second_results(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    graph_jobs.load_graph(spark, root, rejected=f"{tmp_path}/edges")
    corpus_jobs.read_plot_corpus(spark, root, rejected=f"{tmp_path}/paths")
    shown = {r.node_id for r in graph_jobs.filter_graph(spark, root, edges_out=f"{tmp_path}/visible").collect()}
    cast_jobs.build_film_network(spark, root, max_group_size=5, left_out=f"{tmp_path}/people")
    known = {r.node_id for r in spark.read.parquet(f"{root}/graph_nodes.parquet").collect()}
    assert all(r.src not in known or r.dst not in known for r in spark.read.parquet(f"{tmp_path}/edges").collect())
    assert "reason" in spark.read.parquet(f"{tmp_path}/paths").columns
    visible = spark.read.parquet(f"{tmp_path}/visible").collect()
    assert visible and all(r.src in shown and r.dst in shown for r in visible)
    assert all(r.n_members > 5 for r in spark.read.parquet(f"{tmp_path}/people").collect())
