"""The line parser against a plain statement of the rule, on random lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.sources.rating_lines import valid_lines

INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def rule(line):
    """(userid, movieid, rating) of a valid line, or None."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    fields = line.split("::")
    if len(fields) != 4:
        return None
    fields = [f.strip(" \t") for f in fields]
    if not all(INT.fullmatch(fields[i]) for i in (0, 1, 3)) or not NUM.fullmatch(fields[2]):
        return None
    ints = [int(fields[i]) for i in (0, 1, 3)]
    if any(not -(2**63) <= v < 2**63 for v in ints):
        return None
    return (ints[0], ints[1], float(fields[2]))


pieces = st.sampled_from(["1", "42", "-7", "+3", "4.5", "0.5", "3.", "x1", "", " ", "\t", ":", "::", ",", "9" * 20, "\r", "﻿"])
lines = st.lists(pieces, min_size=0, max_size=9).map("".join)
# Made-up lines: mostly four fields built from small pieces, some free-form.
shaped = st.tuples(lines, lines, lines, lines).map(lambda t: "::".join(t))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(shaped, lines), min_size=1, max_size=60))
def test_parser_follows_the_rule(spark, batch):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(batch)], "file_name string, line_no long, line string")
    got = {r.line_no: (r.userid, r.movieid, r.rating) for r in valid_lines(df).collect()}
    expected = {i: v for i, line in enumerate(batch) if (v := rule(line)) is not None}
    assert got == expected


texts = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["a", "%", "\\", "\\N", "N", "n", "\n", "\r", "\t", " ", "é", "::", '"', "%\\"]), max_size=8).map("".join),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_delimited_round_trip_of_any_text(spark, scratch, titles):
    import uuid

    from marquee.sources import schemas
    from marquee.sources.delimited import read_delimited, write_delimited

    # Made-up titles built from the characters the format has to escape.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], schemas.MOVIES)
    path = f"{scratch}/{uuid.uuid4().hex}"
    write_delimited(df, path)
    back = sorted((r.movieid, r.title) for r in read_delimited(spark, path, schemas.MOVIES).collect())
    assert back == sorted(enumerate(titles))
