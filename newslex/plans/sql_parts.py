"""Reference SQL (DuckDB dialect) for the jobs, built from shared pieces.

Each job module defines the full statement of what it computes as a
top-level constant next to its code; tests run the statement in DuckDB over
the same Parquet tables (registered as views under their table names) and
compare it with the Spark result. The pieces here are common table
expressions that those statements share:

* ``NEWS6`` / ``NEWS5``   - positional parsing of the feed lines.
* ``LEXICONS``            - cleaned flat lists (``conf_lex``), dictionary tree
                            (``tree_lex``), their union (``ext_lex``), plus
                            ``words`` and ``stops``.
* ``fmm(texts)``          - relational forward maximum matching over a
                            ``texts(tk, text)`` table, giving
                            ``tokens(tk, ri, p, term)``; (ri, p) orders the
                            tokens of one text.

The segmentation is expressed as joins of every candidate substring with
the word table and a recursive walk over the longest match at each cursor,
independently of the Python scanner used by the Spark jobs.
"""

from __future__ import annotations

FIELD_RE = (r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
            r"\x{205F}\x{3000}]+")
WS_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
TRIM_RE = f"^{WS_CLASS}+|{WS_CLASS}+$"
RUNS_RE = r"[0-9]+(?:\.[0-9]+)+|\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"
RUNS_SINGLE_HAN_RE = r"[0-9]+(?:\.[0-9]+)+|\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"


def parse_news(table: str, six: bool, name: str) -> str:
    if six:
        cols = "f[1] AS code, f[2] AS name, f[3] AS date, f[4] AS time, f[5] AS title, f[6] AS url"
        need = 6
    else:
        cols = ("f[1] AS code, CAST(NULL AS VARCHAR) AS name, f[2] AS date, f[3] AS time, "
                "f[4] AS title, f[5] AS url")
        need = 5
    return f"""{name} AS (
  SELECT path, "offset", regexp_extract(path, '[^/]*$') AS file, {cols}, modified
  FROM (SELECT *, regexp_extract_all(line, '{FIELD_RE}') AS f FROM {table})
  WHERE len(f) >= {need}
)"""


NEWS6 = parse_news("news6_lines", True, "news6")
NEWS5 = parse_news("news5_lines", False, "news5")

CLEAN_LINES = f"""dl AS (
  SELECT path, lineno, line, CASE WHEN t <> '' THEN lower(t) END AS term
  FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''),
                                                '\\r$', ''), '{TRIM_RE}', '', 'g') AS t
        FROM dict_lines)
)"""

CONF_LEX = """conf_lex AS (
  SELECT term, role, min(path) AS source FROM (
    SELECT term, path, CASE WHEN path = 'conf/ext_words.dic' THEN 'word' ELSE 'stop' END AS role
    FROM dl
    WHERE path IN ('conf/stopwords.dic', 'conf/english_stop.dic', 'conf/ext_stopwords.dic',
                   'conf/ext_words.dic') AND term IS NOT NULL)
  GROUP BY term, role
)"""

TREE_ROLE = """CASE regexp_extract(path, '[^/]*$')
      WHEN 'x-noise-char.dic' THEN 'noise_char' WHEN 'x-noise-word.dic' THEN 'noise_word'
      WHEN 'x-unit.dic' THEN 'unit' WHEN 'x-surname.dic' THEN 'surname'
      WHEN 'x-mixed.dic' THEN 'mixed' ELSE 'word' END"""

TREE_LEX = f"""tree_lex AS (
  SELECT term, role, min(path) AS source FROM (
    SELECT term, path, {TREE_ROLE} AS role
    FROM dl
    WHERE starts_with(path, 'dic/') AND suffix(path, '.dic') AND term IS NOT NULL
      AND NOT starts_with(term, '#') AND NOT regexp_full_match(term, '-[0-9]+'))
  GROUP BY term, role
)"""

EXT_LEX = """ext_lex AS (
  SELECT term, role, min(source) AS source
  FROM (SELECT * FROM tree_lex UNION ALL SELECT * FROM conf_lex)
  GROUP BY term, role
)"""

LEXICONS = ",\n".join([
    CLEAN_LINES, CONF_LEX, TREE_LEX, EXT_LEX,
    "words AS (SELECT DISTINCT term FROM ext_lex WHERE role = 'word')",
    "stops AS (SELECT DISTINCT term FROM conf_lex WHERE role = 'stop')",
])


def fmm(texts: str = "texts", words: str = "words", prefix: str = "") -> str:
    """CTEs turning ``texts(tk, text)`` into ``{prefix}tokens(tk, ri, p, term)``."""
    x = prefix
    return f"""{x}runs AS (
  SELECT tk, ri, r[ri] AS run
  FROM (SELECT tk, r, unnest(generate_series(1, len(r))) AS ri
        FROM (SELECT tk, regexp_extract_all(lower(text), '{RUNS_RE}') AS r FROM {texts}))
),
{x}hw AS (SELECT term FROM {words} WHERE regexp_full_match(term, '\\p{{Han}}+')),
{x}hmax AS (SELECT coalesce(max(length(term)), 1) AS m FROM {x}hw),
{x}hr AS (
  SELECT row_number() OVER () AS rid, tk, ri, run FROM {x}runs
  WHERE regexp_full_match(run, '\\p{{Han}}+') AND length(run) > 1
),
{x}hp AS (SELECT rid, unnest(generate_series(1, length(run))) AS p, run FROM {x}hr),
{x}cand AS (
  SELECT c.rid, c.p, max(c.l) AS l
  FROM (SELECT hp.rid, hp.p, g.l, substring(hp.run, hp.p, g.l) AS piece
        FROM {x}hp AS hp, {x}hmax AS hm, generate_series(2, greatest(hm.m, 2)) AS g(l)
        WHERE hp.p + g.l - 1 <= length(hp.run)) AS c
  JOIN {x}hw AS w ON w.term = c.piece
  GROUP BY c.rid, c.p
),
{x}best AS (
  SELECT hp.rid, hp.p, coalesce(c.l, 1) AS l FROM {x}hp AS hp LEFT JOIN {x}cand AS c USING (rid, p)
),
{x}walk(rid, p, l) AS (
  SELECT rid, p, l FROM {x}best WHERE p = 1
  UNION ALL
  SELECT b.rid, b.p, b.l FROM {x}walk AS w JOIN {x}best AS b ON b.rid = w.rid AND b.p = w.p + w.l
),
{x}tokens AS (
  SELECT hr.tk, hr.ri, w.p, substring(hr.run, w.p, w.l) AS term
  FROM {x}walk AS w JOIN {x}hr AS hr USING (rid)
  UNION ALL
  SELECT tk, ri, 1 AS p, run AS term FROM {x}runs
  WHERE NOT (regexp_full_match(run, '\\p{{Han}}+') AND length(run) > 1)
)"""


def single_han_tokens(texts: str = "texts", name: str = "tokens") -> str:
    """Tokens with no word list: each Han character alone; ``{name}(tk, ri, term)``."""
    return f"""{name} AS (
  SELECT tk, ri, r[ri] AS term
  FROM (SELECT tk, r, unnest(generate_series(1, len(r))) AS ri
        FROM (SELECT tk, regexp_extract_all(lower(text), '{RUNS_SINGLE_HAN_RE}') AS r
              FROM {texts}))
)"""


TITLE_TEXTS = """texts AS (
  SELECT row_number() OVER () AS tk, path, "offset", code, name, date, time, url, title AS text
  FROM news6
)"""

TITLE_TOKENS = f"""WITH RECURSIVE
{NEWS6},
{LEXICONS},
{TITLE_TEXTS},
{fmm()}"""

CONTENT_TOKENS = f"""{TITLE_TOKENS},
content AS (
  SELECT t.*, x.path, x."offset", x.code, x.name, x.date, x.time, x.url
  FROM tokens AS t JOIN texts AS x USING (tk)
  WHERE t.term NOT IN (SELECT term FROM stops)
)"""
