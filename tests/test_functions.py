"""Column expressions on small rows built here, including awkward ones."""

from pyspark.sql import functions as F

from reelnet.functions import clean_markup, fold_name, mentions, plot_section, slugify, tokens, unwrap_links
from reelnet.functions.text import bigrams
from reelnet.operators.corpus import document_status

# Invented plot texts in wiki markup, made up for the test.
DOCS = [
    (1, "Plot not found."),
    (2, "{{No plot|date=May 2020}}\n\n"),
    (3, "''Tides'' has three parts:\n\n"),
    (4, "{{more plot|date=May 2020}}\nAda (Mia Holt) meets Bo (Léo Marsh).<ref name=\"a\" /> They sail."
        "<ref>{{cite web|title=A {{!}} B|url=https://example.org/?p=1|access-date=2 May 2020 }}</ref>\n\n"),
    (5, "=\n\nA pilot (played by Mia Holt) lands.<br>She&nbsp;finds [[Port town|a port]].\n\nthumb|[[Mia Holt]]\n"),
    (6, "Two cooks (Ian Roe and Léo Marsh) flee.\n\n"),
    (7, None),
]


def test_slugs(spark):
    cases = {"Night: Part 2": "Night__Part_2", "Salt & Sea": "Salt___Sea", "Dr. Who's Café!": "Dr_Who_s_Cafe",
             "A/B/C": "A_B_C", "Why Me?": "Why_Me_", "''Echo''": "__Echo__", "Ñandú 2046": "Nandu_2046",
             " x ": "_x_"}
    df = spark.createDataFrame([(k,) for k in cases], "title string")
    got = {r.title: r.slug for r in df.select("title", slugify(F.col("title")).alias("slug")).collect()}
    assert got == cases


def test_clean_status_and_mentions(spark):
    df = spark.createDataFrame(DOCS, "id long, content string")
    c = df.select("id", "content", clean_markup(F.col("content")).alias("clean"))
    out = {r.id: r for r in c.select("id", "clean", document_status(F.col("content"), F.col("clean")).alias("status"),
                                    mentions(F.col("clean")).alias("names")).collect()}
    assert out[1].clean == "Plot not found." and out[1].status == "missing"
    assert out[2].clean == "" and out[2].status == "empty"
    assert out[3].clean == "Tides has three parts:" and out[3].status == "truncated"
    assert out[4].clean == "Ada (Mia Holt) meets Bo (Léo Marsh). They sail."
    assert out[5].clean == "A pilot (played by Mia Holt) lands. She finds a port."
    assert out[6].clean == "Two cooks (Ian Roe and Léo Marsh) flee."
    assert out[7].status == "missing"
    assert out[4].names == ["Mia Holt", "Léo Marsh"]
    assert out[5].names == ["Mia Holt"]
    assert sorted(out[6].names) == ["Ian Roe", "Léo Marsh"]
    assert out[1].names == [] and out[7].names == []


def test_mentions_reject_particles_and_long_runs(spark):
    # Invented sentence, made up for the test.
    text = "A (Ana de Voss) b (Al Bo Cy Di Ed) c (Éva Ström, Jo Ng) d (x Yz) e ((Ab Cd)) f (Ab Cd)"
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(mentions(F.col("t")).alias("m")).first().m
    assert got == ["Éva Ström", "Jo Ng", "Ab Cd"]


def test_plot_section(spark):
    pages = [
        ("lead\n== Plot ==\nbody one\n\nbody two\n== Cast ==\nx", "body one\n\nbody two"),
        ("== plot summary ==\n=== Part one ===\ninner\n== Cast ==", ""),
        ("no heading\n=== Plot ===\nx", None),
        ("a\n==Synopsis==\nlast section", "last section"),
        ("a\n== Plot ==", ""),
        ("a\n== Plot == extra\nb", None),
    ]
    df = spark.createDataFrame(pages, "m string, want string")
    for r in df.select(plot_section(F.col("m")).alias("got"), "want").collect():
        assert r.got == r.want
    deep = spark.createDataFrame([("== Plot ==\nx\n=== Part ===\ny\n== Cast ==",)], "m string")
    assert deep.select(plot_section(F.col("m"), subsections=True)).first()[0] == "x\n=== Part ===\ny"


def test_links_tokens_bigrams_and_names(spark):
    df = spark.createDataFrame([("[[a|b]] [[c]] [[d|e|f]] [x]",)], "t string")
    assert df.select(unwrap_links(F.col("t"))).first()[0] == "b c [[d|e|f]] [x]"
    t = spark.createDataFrame([("Çà va, 2 ÉTÉ-x!",)], "t string").select(tokens(F.col("t")).alias("k"))
    assert t.first().k == ["çà", "va", "été", "x"]
    assert t.select(bigrams(F.col("k"))).first()[0] == ["çà va", "va été", "été x"]
    one = spark.createDataFrame([(["a"],), ([],)], "k array<string>")
    assert [r[0] for r in one.select(bigrams(F.col("k"))).collect()] == [[], []]
    n = spark.createDataFrame([("  Léo MARSH ",)], "n string")
    assert n.select(fold_name(F.col("n"))).first()[0] == "leo marsh"
