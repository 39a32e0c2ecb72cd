"""Criteria filtering agrees with a plain-Python statement of the matching rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionlens import schemas
from sessionlens.operators.criteria import Criteria, filter_sessions

WORDS = ["a", "b", "ab", "a,b", "", "A", " a"]
word = st.sampled_from(WORDS)
maybe_word = st.one_of(st.none(), word)
param_text = st.one_of(st.none(), st.sampled_from(["", ",", "a", "b", "a,b", "ab,A", ",a,", " a", "0", "1,12", "01"]))
age_text = st.one_of(st.none(), st.sampled_from(["", "10", "30", "50", "-1"]))


def tokens(text):
    if text is None or text == "":
        return None
    return {t for t in text.split(",") if t != ""}


def passes(row, c: Criteria) -> bool:
    age, prof, city, sex, kws, cats = row
    if c.start_age and c.end_age:
        if age is None or not int(c.start_age) <= age <= int(c.end_age):
            return False
    for text, value in ((c.professionals, prof), (c.cities, city)):
        toks = tokens(text)
        if toks is not None and (value is None or not set(value.split(",")) & toks):
            return False
    if c.sex and sex != c.sex:
        return False
    toks = tokens(c.keywords)
    if toks is not None and not {w for k in kws for w in k.split(",")} & toks:
        return False
    toks = tokens(c.category_ids)
    if toks is not None and not {str(x) for x in cats} & toks:
        return False
    return True


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 60)),
        maybe_word,
        maybe_word,
        st.one_of(st.none(), st.sampled_from(["male", "female", "Male", "a"])),
        st.lists(st.sampled_from(["a", "b", "a,b", "hot", "pot"]), unique=True, max_size=3),
        st.lists(st.sampled_from([0, 1, 12, 7]), unique=True, max_size=3),
    ),
    min_size=1,
    max_size=25,
)
criteria_strategy = st.builds(
    Criteria,
    start_age=age_text,
    end_age=age_text,
    professionals=param_text,
    cities=param_text,
    sex=st.one_of(st.none(), st.sampled_from(["", "male", "female", "male,female"])),
    keywords=param_text,
    category_ids=param_text,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, crit=criteria_strategy)
def test_filter_matches_rules(spark, rows, crit):
    start = dt.datetime(2026, 5, 4, 9, 0, 0)
    data = [
        (f"s{i}", i, sorted(kws), sorted(cats), 0, 1, start, age, prof, city, sex)
        for i, (age, prof, city, sex, kws, cats) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, schemas.ENRICHED_SCHEMA)
    got = sorted(r["session_id"] for r in filter_sessions(df, crit).collect())
    want = sorted(f"s{i}" for i, row in enumerate(rows) if passes((row[0], row[1], row[2], row[3], row[4], row[5]), crit))
    assert got == want
