"""Column expressions for splitting, cleaning and classifying text.

All patterns are Java regular expressions evaluated inside the JVM by
``regexp_extract_all`` / ``regexp_replace`` / ``rlike``, so they stay in
whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of a news line: tab, LF, VT, FF, CR, the information
# separators U+001C..U+001F and the Unicode space separators except the
# no-break spaces U+00A0, U+2007 and U+202F.
RARE_SEPARATORS = r"\t\n\u000B\f\r\u001C-\u001F\u1680\u2000-\u2006\u2008-\u200A\u205F\u3000"
FIELD_SEPARATORS = RARE_SEPARATORS + " "

# Characters with the Unicode White_Space property (used to trim word-list
# entries and article lines).
WHITE_SPACE = r"\t\n\u000B\f\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
TRIM_PATTERN = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

# Characters that split a title into phrases for the phrase index: space,
# tab, LF, CR and FF.
PHRASE_PATTERN = r"[^ \t\n\r\f]+"

# Script runs, tried in order at each position: a dotted number, a Han run,
# a run of other letters and digits. Everything else separates runs.
DOTTED_NUMBER = r"[0-9]+(?:\.[0-9]+)+"
HAN_RUN = r"\p{IsHan}+"
OTHER_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"
RUN_PATTERN = f"{DOTTED_NUMBER}|{HAN_RUN}|{OTHER_RUN}"
# The same runs when no word list is given: each Han character stands alone.
RUN_PATTERN_SINGLE_HAN = f"{DOTTED_NUMBER}|\\p{{IsHan}}|{OTHER_RUN}"


def fields(line: Column) -> Column:
    """Maximal runs of non-separator characters of a news line (empty array for null)."""
    # Most lines have no separator but spaces, which two ranges show sooner than the whole list.
    other = line.rlike(r"[\u0000-\u001F\u1680-\u3000]")
    pieces = F.when(other, F.split(F.regexp_replace(line, f"[{RARE_SEPARATORS}]", " "), " ")).otherwise(F.split(line, " "))
    return F.coalesce(F.array_remove(pieces, ""), F.array().cast("array<string>"))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/', byte for byte."""
    return F.substring_index(path, "/", -1)


def clean_entry(line: Column) -> Column:
    """Clean one raw word-list line: drop one BOM and one trailing CR, trim
    Unicode white space, lower-case. Blank results become null."""
    no_bom = F.regexp_replace(line, r"^\uFEFF", "")
    no_cr = F.regexp_replace(no_bom, r"\r$", "")
    trimmed = F.regexp_replace(no_cr, TRIM_PATTERN, "")
    return F.when(F.length(trimmed) > 0, F.lower(trimmed))


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode White_Space characters."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def script_runs(lowered: Column, single_han: bool = False) -> Column:
    """Split lower-cased text into the ordered array of its script runs."""
    pattern = RUN_PATTERN_SINGLE_HAN if single_han else RUN_PATTERN
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def is_han_run(token: Column) -> Column:
    """True when a run or token consists of Han characters."""
    return token.rlike(r"^\p{IsHan}+$")


def phrases(text: Column) -> Column:
    """Split on space, tab, LF, CR and FF, keeping case and punctuation."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PHRASE_PATTERN), 0),
                      F.array().cast("array<string>"))


def valid_event_time(date: Column, time: Column) -> Column:
    """UTC timestamp of a 'yyyy-mm-dd' date and 'HH:MM' or 'HH:MM:SS' time.

    Null unless both fields are well formed and name a real calendar instant.
    """
    date_ok = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    time_ok = time.rlike(r"^[0-9]{2}:[0-9]{2}(:[0-9]{2})?$")
    full_time = F.when(F.length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time)
    # The explicit offset makes the instant independent of the session time zone.
    stamp = F.concat(date, F.lit(" "), full_time, F.lit("+00:00")).try_cast("timestamp")
    return F.when(date_ok & time_ok, stamp)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a timestamp (fractional part kept)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def hour_start(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def valid_date(date: Column) -> Column:
    """A DATE for a field written 'yyyy-mm-dd' that names a real calendar day."""
    return F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(date, F.lit("yyyy-MM-dd")).cast("date"))


def escape_regex(term: str) -> str:
    """Quote a literal word for use inside a Java regular expression."""
    special = set("\\^$.|?*+()[]{}-&")
    return "".join("\\" + ch if ch in special else ch for ch in term)
