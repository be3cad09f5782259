"""All identifiers below are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plume.llm.personal_data import find_personal_data, identifiers, listed, plain_identifiers
from tests.llm.helpers import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub(r"\D", "", match)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(part) <= 255 for part in match.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@settings(max_examples=400, deadline=None)
@given(st.text("ab1204@..+- ()_é", max_size=40) | st.from_regex(r"(4|42|\+1)[0-9 -]{10,20}( a@b\.c|1\.2\.3\.)[0-9]{1,4}", fullmatch=True))
def test_plain_identifiers_follow_the_patterns(text):
    want = {(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])}
    assert set(plain_identifiers(text)) == want
    assert {s[:3] for s in identifiers(text) if not s[3]} == want


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "john dot doe at mail3 dot example dot com"),
        ("email", "john.doe (at) example [dot] org"),
        ("email", "john＠example.com"),
        ("email", "jоhn@exаmple.com"),  # two Cyrillic letters
        ("email", "john\u200b.doe@example.com"),
        ("phone", "plus one five five five one two three four five six seven"),
        ("phone", "＋４９ 151 2345 6789"),
        ("card", "four nine two nine three four eight three eight five one four six three zero six"),
        ("ip", "192 dot 168 dot 1 dot 12"),
        ("ip", "1l2.168.1O2.7"),
    ],
)
def test_disguises_are_found_where_they_stand(kind, disguised):
    text = f"Ünder this, {disguised}, écrit"
    found = [text[a:b] for k, a, b, hidden in identifiers(text) if k == kind and hidden]
    assert found == [disguised]


@pytest.mark.parametrize(
    "clean",
    ["Look at the dot matrix at one.", "See us at example.com", "One two three, six sept huit.", "He was at noon. Then", "пишите в отдел"],
)
def test_clean_text_is_left_alone(clean):
    assert identifiers(clean) == []


def test_table_with_odd_rows(spark):
    rows = [(1, "a@b.example"), (1, "a@b.example"), (2, None), (3, ""), (None, "x" * 300_000 + " 1.2.3.4"), (4, "9" * 100_000)]
    table = documents(spark, rows).withColumnRenamed("score", "spans")
    found = find_personal_data(table)
    assert found.columns == [c for c in table.columns if c != "spans"] + ["spans"]
    got = [(r.doc_id, r.found) for r in found.select("doc_id", listed(found["spans"]).alias("found")).collect()]
    want = [(1, "email:0:11")] * 2 + [(2, ""), (3, ""), (None, "ip:300001:300008"), (4, "")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_personal_data(table.limit(0), out="found").count() == 0
