"""Jobs that load, combine and audit the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslex.plans import common, sql_parts
from newslex.sources import lexicon as lex


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop lists and the user word list as one clean lexicon (term, role, source)."""
    return common.conf_lexicon(spark, data_dir)


def lexicon_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary tree as a lexicon, roles decided by file names."""
    return common.tree_lexicon(spark, data_dir)


def lexicon_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree lexicon plus user words and stop lists: the lexicon segmenting jobs use."""
    return common.full_lexicon(spark, data_dir)


def lexicon_length_limit(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Tree lexicon without 'word' entries longer than ``n`` code points."""
    return lex.limit_word_length(common.tree_lexicon(spark, data_dir), n)


def lexicon_role_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that hold two or more roles in the extended lexicon."""
    return lex.role_conflicts(common.full_lexicon(spark, data_dir))


def lexicon_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dictionary lines that add no lexicon entry, with the reason."""
    return lex.quarantine(common.dict_lines(spark, data_dir))


_LEX = f"WITH {sql_parts.LEXICONS}"

LEXICON_LOAD_SQL = f"{_LEX}\nSELECT term, role, source FROM conf_lex"
LEXICON_TREE_LOAD_SQL = f"{_LEX}\nSELECT term, role, source FROM tree_lex"
LEXICON_EXTEND_SQL = f"{_LEX}\nSELECT term, role, source FROM ext_lex"
LEXICON_LENGTH_LIMIT_SQL = f"""{_LEX}
SELECT term, role, source FROM tree_lex WHERE role <> 'word' OR length(term) <= 4"""
LEXICON_ROLE_CONFLICTS_SQL = f"""{_LEX}
SELECT term, list_sort(list(DISTINCT role)) AS roles, list_sort(list(DISTINCT source)) AS sources
FROM ext_lex GROUP BY term HAVING count(DISTINCT role) >= 2"""
LEXICON_QUARANTINE_SQL = f"""{_LEX},
tagged AS (
  SELECT path, lineno, line, term,
         path IN ('conf/stopwords.dic', 'conf/english_stop.dic', 'conf/ext_stopwords.dic',
                  'conf/ext_words.dic') AS is_conf,
         starts_with(path, 'dic/') AND suffix(path, '.dic') AS is_tree
  FROM dl WHERE NOT starts_with(path, 'skip/')
),
roled AS (
  SELECT *, CASE WHEN is_conf THEN (CASE WHEN path = 'conf/ext_words.dic' THEN 'word' ELSE 'stop' END)
                 WHEN is_tree THEN {sql_parts.TREE_ROLE} END AS role,
         CASE WHEN NOT (is_conf OR is_tree) THEN 'not_a_list'
              WHEN term IS NULL THEN 'blank'
              WHEN is_tree AND starts_with(term, '#') THEN 'comment'
              WHEN is_tree AND regexp_full_match(term, '-[0-9]+') THEN 'trailer' END AS bad
  FROM tagged
)
SELECT path, lineno, line, bad AS reason FROM roled WHERE bad IS NOT NULL
UNION ALL
SELECT path, lineno, line, 'duplicate' AS reason FROM (
  SELECT *, row_number() OVER (PARTITION BY term, role ORDER BY path, lineno) AS rn
  FROM roled WHERE bad IS NULL) WHERE rn > 1"""
