"""The archive against a line-by-line reading, and its odd lines. All news is made up for the test."""

import datetime as dt
import re

from newslex.functions.text import FIELD_SEPARATORS
from newslex.plans.archive import news_archive, read_any_layout
from newslex.sources.store import TableStore

FIELD = re.compile(f"[^{FIELD_SEPARATORS}]+")


def moment(date, time):
    if not (re.fullmatch(r"\d{4}-\d\d-\d\d", date, re.ASCII) and re.fullmatch(r"\d\d:\d\d(:\d\d)?", time, re.ASCII)):
        return None
    try:
        return dt.datetime.fromisoformat(f"{date} {time}")
    except ValueError:
        return None


def read_line(line):
    fields = FIELD.findall(line)
    for named in (0, 1):
        at = 1 + named
        if len(fields) > at + 1 and moment(fields[at], fields[at + 1]):
            rest = fields[at + 2:]
            urls = [i for i, f in enumerate(rest) if f.startswith(("http://", "https://"))]
            if urls and urls[0] > 0:
                return (rest[urls[0]], fields[0], fields[1] if named else None, moment(fields[at], fields[at + 1]),
                        " ".join(rest[:urls[0]]))
    return None


def test_equals_reading_every_line(spark, sf0001, tmp_path):
    lines = [r for t in ("news6_lines", "news5_lines") for r in spark.read.parquet(f"{sf0001}/{t}.parquet").collect()]
    latest, titles, counts, rejected = {}, {}, {}, []
    for r in sorted(lines, key=lambda r: (r.modified, r.path.encode(), r.offset, r.line.encode())):
        found = read_line(r.line)
        if found is None:
            rejected.append((r.path, r.offset, r.line))
            continue
        latest[found[0]] = found
        titles.setdefault(found[0], set()).add(found[4])
        counts[found[0]] = counts.get(found[0], 0) + 1
    want = {(*latest[u], len(titles[u]), counts[u]) for u in latest}
    got = [tuple(r) for r in news_archive(spark, sf0001, str(tmp_path / "store")).collect()]
    assert len(got) == len(want) and set(got) == want
    stored = TableStore(spark, str(tmp_path / "store")).read("rejected").select("path", "offset", "line").collect()
    assert sorted(map(tuple, stored)) == sorted(rejected)
    assert sum(r[-1] for r in got) + len(stored) == len(lines)


def test_layouts_and_split_titles(spark):
    url = "http://n.example/1"
    lines = {
        f"c1 2024-02-29 09:30 涨 {url}": ("c1", None, "涨", url),
        f"c1 名 2024-02-29 09:30:05 涨 了\u3000吗 {url} more http://b": ("c1", "名", "涨 了 吗", url),
        f"c1 2024-01-01 2024-02-29 09:30 涨 {url}": ("c1", "2024-01-01", "涨", url),
        f"c1 2023-02-29 09:30 涨 {url}": None, f"c1 2024-02-28 24:30 涨 {url}": None,
        f"c1 2024-02-28 09:30 {url}": None, f"c1 2024-02-28 09:30 {url} {url}": None,
        "c1 2024-02-28 09:30 涨 HTTP://n.example": None, f"c1 a b 2024-02-28 09:30 涨 {url}": None, "": None}
    df = spark.createDataFrame([("p", i, line, None) for i, line in enumerate(lines)],
                               "path string, offset bigint, line string, modified timestamp")
    rows = {r.line: r for r in read_any_layout(df).collect()}
    for line, want in lines.items():
        r = rows[line]
        assert r.valid == (want is not None)
        assert (r.code, r.name, r.title, r.url) == (want or (None,) * 4)
