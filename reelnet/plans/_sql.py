"""Shared SQL fragments for the DuckDB statements that restate what each job returns."""


def slug(x: str) -> str:
    """SQL for the file-name slug of expression ``x``."""
    return (f"regexp_replace(regexp_replace(strip_accents({x}), '[.!]', '', 'g'), "
            f"'[^A-Za-z0-9]', '_', 'g')")


def strip(x: str) -> str:
    """SQL removing leading and trailing white space."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def clean(x: str) -> str:
    """SQL cleaning wiki markup, step for step as ``functions.clean_markup``."""
    s = f"regexp_replace({x}, '<ref(?:\\s[^>]*)?/>', '', 'g')"
    s = f"regexp_replace({s}, '(?s)<ref(?:\\s[^>]*)?>.*?</ref>', '', 'g')"
    for _ in range(3):
        s = f"regexp_replace({s}, '\\{{\\{{[^{{}}]*\\}}\\}}', '', 'g')"
    s = f"regexp_replace({s}, '(?m)^(?:=+|thumb\\|[^\\n]*)$', '', 'g')"
    s = unwrap(s)
    s = f"regexp_replace({s}, '(?i)<br\\s*/?>', ' ', 'g')"
    s = f"regexp_replace({s}, '''{{2,}}', '', 'g')"
    s = f"replace({s}, '&nbsp;', ' ')"
    s = f"replace({s}, '&lt;', '<')"
    s = f"replace({s}, '&gt;', '>')"
    s = f"replace({s}, '&quot;', '\"')"
    s = f"replace({s}, '&amp;', '&')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return f"regexp_replace({s}, '^ | $', '', 'g')"


def unwrap(x: str) -> str:
    """SQL replacing wiki links by their display text."""
    return f"regexp_replace({x}, '\\[\\[(?:[^\\[\\]|]*\\|)?([^\\[\\]|]*)\\]\\]', '\\1', 'g')"


def status(content: str, cleaned: str) -> str:
    """SQL for the document status of a plot file."""
    return (f"CASE WHEN {content} IS NULL OR {cleaned} = 'Plot not found.' THEN 'missing' "
            f"WHEN {cleaned} = '' THEN 'empty' WHEN ends_with({cleaned}, ':') THEN 'truncated' "
            f"ELSE 'ok' END")


PLOT_PATH = "^([^/]+)/([\\pL_]+)/((?:19|20)[0-9]{2})/([A-Za-z0-9_]+)\\.txt$"

# Corpus rows of the plot_files table: valid paths, typed keys, text and status.
CORPUS_CTE = f"""corpus AS (
  SELECT path,
         regexp_extract(path, '{PLOT_PATH}', 2) AS category,
         CAST(regexp_extract(path, '{PLOT_PATH}', 3) AS INTEGER) AS year,
         regexp_extract(path, '{PLOT_PATH}', 4) AS slug,
         CASE WHEN {strip('content')} = 'Plot not found.' THEN NULL ELSE content END AS text,
         {clean('content')} AS clean,
         {status('content', clean('content'))} AS status
  FROM plot_files WHERE regexp_matches(path, '{PLOT_PATH}'))"""

TOKENS = "list_transform(regexp_extract_all(coalesce({x}, ''), '\\pL+'), lambda t: lower(t))"


def tokens(x: str) -> str:
    """SQL list of lower-cased letter runs of ``x``."""
    return TOKENS.format(x=x)


def category_cte(name: str = "cats") -> str:
    """CTE resolving one category per listed film."""
    return f"""{name} AS (
  SELECT film_id, CASE WHEN min(genre) IS NULL THEN NULL WHEN min(genre) = max(genre) THEN min(genre)
                       ELSE 'Mix' END AS category
  FROM genre_listings GROUP BY film_id)"""


SECTION_CTES = """p AS (SELECT page_id, markup FROM {pages} WHERE markup IS NOT NULL),
l AS (SELECT page_id, unnest(range(1, len(parts) + 1)) AS i, unnest(parts) AS line
      FROM (SELECT page_id, string_split(markup, chr(10)) AS parts FROM p)),
h AS (SELECT page_id, min(i) AS hi FROM l
      WHERE regexp_matches(lower(line), '^== *(?:plot|synopsis|plot summary) *==$') GROUP BY page_id),
nx AS (SELECT h.page_id, h.hi, min(l.i) AS ni FROM h LEFT JOIN l
       ON l.page_id = h.page_id AND l.i > h.hi AND starts_with(l.line, '=') GROUP BY h.page_id, h.hi),
body AS (SELECT nx.page_id, string_agg(l.line, chr(10) ORDER BY l.i) AS txt FROM nx LEFT JOIN l
         ON l.page_id = nx.page_id AND l.i > nx.hi AND (nx.ni IS NULL OR l.i < nx.ni)
         GROUP BY nx.page_id),
section AS (SELECT p.page_id,
                   CASE WHEN nx.page_id IS NULL THEN NULL
                        ELSE coalesce(regexp_replace(body.txt, '^\\s+|\\s+$', '', 'g'), '') END AS text
            FROM p LEFT JOIN nx USING (page_id) LEFT JOIN body USING (page_id))"""

NEWEST_CTE = """newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id
                  ORDER BY revision DESC, fetched_at DESC, page_id DESC) AS rn
                 FROM wiki_pages WHERE markup IS NOT NULL) WHERE rn = 1)"""

# Cleaned plot and status of every film, from its newest usable fetch.
PLOT_CORPUS_CTES = (NEWEST_CTE + ",\n" + SECTION_CTES.format(pages="newest") + f""",
plots AS (SELECT f.film_id, {clean('s.text')} AS plot
          FROM films f LEFT JOIN newest n ON n.film_id = f.film_id
          LEFT JOIN section s ON s.page_id = n.page_id),
plot_corpus AS (SELECT film_id, plot,
                CASE WHEN plot IS NULL THEN 'missing' WHEN plot = '' THEN 'empty'
                     WHEN ends_with(plot, ':') THEN 'truncated' ELSE 'ok' END AS status FROM plots)""")
