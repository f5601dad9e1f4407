"""Word lists (dictionaries and stop lists) as one clean lexicon table.

Input is a table of raw dictionary lines ``(path, lineno, line)``; ``path`` is
relative to the word-list root (``conf/stopwords.dic``, ``dic/finance.dic``).
Output is ``(term, role, source)`` with one row per distinct ``(term, role)``
and ``source`` the smallest contributing path in byte order.

Cleaning, in order: drop one leading BOM and one trailing CR, trim Unicode
White_Space, drop blank lines, lower-case. Entries are literal text: regex
metacharacters, '#' and '-' are ordinary entries in flat lists. In the
dictionary tree, '#' comment lines and '-digits' trailers are dropped, and
files whose base name starts with ``x-`` take special roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslex.functions.text import base_name, clean_entry

LEXICON_COLUMNS = ["term", "role", "source"]

# Flat lists read from the configuration folder, and the role each gives.
CONF_ROLES = {
    "conf/stopwords.dic": "stop",
    "conf/english_stop.dic": "stop",
    "conf/ext_stopwords.dic": "stop",
    "conf/ext_words.dic": "word",
}

# Special files of the dictionary tree (by base name) and their roles; every
# other ``.dic`` file of the tree holds ordinary words.
TREE_ROLES = {
    "x-noise-char.dic": "noise_char",
    "x-noise-word.dic": "noise_word",
    "x-unit.dic": "unit",
    "x-surname.dic": "surname",
    "x-mixed.dic": "mixed",
}
TREE_ROOT = "dic/"
TREE_SUFFIX = ".dic"


def _role_map(mapping: dict[str, str], key):
    expr = None
    for name, role in mapping.items():
        expr = (F.when(key == name, role) if expr is None else expr.when(key == name, role))
    return expr


def cleaned_lines(dict_lines: DataFrame) -> DataFrame:
    """Raw lines with their cleaned entry (``term``, null when blank)."""
    return dict_lines.select("path", "lineno", "line", clean_entry(F.col("line")).alias("term"))


def _tree_filter(df: DataFrame, root: str) -> DataFrame:
    return df.where(F.col("path").startswith(root) & F.col("path").endswith(TREE_SUFFIX))


def _tree_role(roles: dict[str, str]):
    return F.coalesce(_role_map(roles, base_name(F.col("path"))), F.lit("word"))


def _tree_dropped(term):
    """Reason a cleaned tree entry is dropped: a comment or a '-digits' trailer."""
    return (F.when(term.startswith("#"), "comment")
            .when(term.rlike(r"^-[0-9]+$"), "trailer"))


def _distinct_pairs(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("term", "role").agg(F.min("path").alias("source"))
            .select(*LEXICON_COLUMNS))


def conf_entries(dict_lines: DataFrame, files: dict[str, str] | None = None) -> DataFrame:
    """Cleaned entries of flat lists with their roles: path, lineno, line, term, role."""
    files = CONF_ROLES if files is None else files
    df = dict_lines.where(F.col("path").isin(list(files)))
    return cleaned_lines(df).withColumn("role", _role_map(files, F.col("path")))


def tree_entries(dict_lines: DataFrame, roles: dict[str, str] | None = None,
                 root: str = TREE_ROOT) -> DataFrame:
    """Cleaned entries of the dictionary tree with roles and drop reasons."""
    roles = TREE_ROLES if roles is None else roles
    df = cleaned_lines(_tree_filter(dict_lines, root)).withColumn("role", _tree_role(roles))
    return df.withColumn("dropped", _tree_dropped(F.col("term")))


def load_lexicon(dict_lines: DataFrame, files: dict[str, str] | None = None) -> DataFrame:
    """Stop lists and user word lists as one lexicon (term, role, source)."""
    entries = conf_entries(dict_lines, files).where(F.col("term").isNotNull())
    return _distinct_pairs(entries)


def load_lexicon_tree(dict_lines: DataFrame, roles: dict[str, str] | None = None,
                      root: str = TREE_ROOT) -> DataFrame:
    """The dictionary tree as a lexicon; special files keep their own roles."""
    entries = tree_entries(dict_lines, roles, root)
    return _distinct_pairs(entries.where(F.col("term").isNotNull() & F.col("dropped").isNull()))


def extend_lexicon(base: DataFrame, *extras: DataFrame) -> DataFrame:
    """Union of lexicons, one row per (term, role) with the smallest source."""
    combined = base.select(*LEXICON_COLUMNS)
    for extra in extras:
        combined = combined.unionByName(extra.select(*LEXICON_COLUMNS))
    return (combined.groupBy("term", "role").agg(F.min("source").alias("source"))
            .select(*LEXICON_COLUMNS))


def limit_word_length(lexicon: DataFrame, n: int = 0) -> DataFrame:
    """Drop 'word' entries longer than ``n`` code points; 0 keeps everything."""
    if n <= 0:
        return lexicon
    return lexicon.where((F.col("role") != "word") | (F.char_length("term") <= n))


def role_terms(lexicon: DataFrame, role: str) -> DataFrame:
    """The distinct terms of one role, as a one-column table."""
    return lexicon.where(F.col("role") == role).select("term").distinct()


def stop_list(dict_lines: DataFrame, paths: list[str]) -> DataFrame:
    """Cleaned, distinct entries of the named flat lists, as stop terms."""
    entries = cleaned_lines(dict_lines.where(F.col("path").isin(paths)))
    return entries.where(F.col("term").isNotNull()).select("term").distinct()


def vocabulary(dict_lines: DataFrame, conf_files: dict[str, str] | None = None,
               tree_roles: dict[str, str] | None = None, root: str = TREE_ROOT,
               role: str = "word") -> DataFrame:
    """Distinct terms of one role over the tree and the flat lists, in one pass.

    Equal to ``role_terms(extend_lexicon(load_lexicon_tree(..), load_lexicon(..)), role)``
    but read with a single scan and one aggregation.
    """
    conf_files = CONF_ROLES if conf_files is None else conf_files
    tree_roles = TREE_ROLES if tree_roles is None else tree_roles
    conf_paths = [p for p, r in conf_files.items() if r == role]
    in_tree = F.col("path").startswith(root) & F.col("path").endswith(TREE_SUFFIX)
    tree_role = _tree_role(tree_roles)
    picked = dict_lines.where(F.col("path").isin(conf_paths) | (in_tree & (tree_role == role)))
    entries = picked.select(F.col("path"), clean_entry(F.col("line")).alias("term"))
    tree_drop = (F.col("path").startswith(root) & F.col("path").endswith(TREE_SUFFIX)
                 & _tree_dropped(F.col("term")).isNotNull())
    return entries.where(F.col("term").isNotNull() & ~tree_drop).select("term").distinct()


def role_conflicts(lexicon: DataFrame) -> DataFrame:
    """Terms listed under two or more roles, with their roles and sources."""
    grouped = lexicon.groupBy("term").agg(
        F.array_sort(F.collect_set("role")).alias("roles"),
        F.array_sort(F.collect_set("source")).alias("sources"))
    return grouped.where(F.size("roles") >= 2)


def quarantine(dict_lines: DataFrame, conf_files: dict[str, str] | None = None,
               tree_roles: dict[str, str] | None = None, root: str = TREE_ROOT,
               excluded_prefix: str = "skip/") -> DataFrame:
    """Every raw dictionary line that adds no lexicon entry, with the reason.

    Reasons: 'not_a_list' (a file that is neither a flat list nor a tree
    ``.dic`` file), 'blank', 'comment', 'trailer', and 'duplicate' for a
    (term, role) already given by a line earlier in (path, lineno) order.
    """
    conf_files = CONF_ROLES if conf_files is None else conf_files
    tree_roles = TREE_ROLES if tree_roles is None else tree_roles
    lines = dict_lines.where(~F.col("path").startswith(excluded_prefix))
    is_conf = F.col("path").isin(list(conf_files))
    is_tree = F.col("path").startswith(root) & F.col("path").endswith(TREE_SUFFIX)
    term = clean_entry(F.col("line"))
    role = (F.when(is_conf, _role_map(conf_files, F.col("path")))
            .when(is_tree, _tree_role(tree_roles)))
    df = lines.select("path", "lineno", "line", term.alias("term"), role.alias("role"),
                      is_conf.alias("is_conf"), is_tree.alias("is_tree"))
    dropped_in_tree = F.col("is_tree") & (F.col("term").startswith("#")
                                          | F.col("term").rlike(r"^-[0-9]+$"))
    usable = (F.col("is_conf") | F.col("is_tree")) & F.col("term").isNotNull() & ~dropped_in_tree
    unusable_reason = (F.when(~(F.col("is_conf") | F.col("is_tree")), "not_a_list")
                       .when(F.col("term").isNull(), "blank")
                       .when(F.col("term").startswith("#"), "comment")
                       .otherwise("trailer"))
    rejected = df.where(~usable).select("path", "lineno", "line",
                                        unusable_reason.alias("reason"))
    earliest = Window.partitionBy("term", "role").orderBy("path", "lineno")
    repeated = (df.where(usable).withColumn("rank", F.row_number().over(earliest))
                .where(F.col("rank") > 1)
                .select("path", "lineno", "line", F.lit("duplicate").alias("reason")))
    return rejected.unionByName(repeated)
