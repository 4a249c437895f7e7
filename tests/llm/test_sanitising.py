"""Tests for PII detection against Python's regular expressions, and for masking quasi-identifiers in a test corpus.

All addresses, numbers and names here are synthetic.
"""

import hashlib
import random
import re

from fitloom.llm import queries
from fitloom.llm.sanitising import sanitise
from tests.llm import brute_force
from tests.support.executions import recorded
from tests.support.tables import collect_rows

TRICKY_TEXTS = [
    "😀é a@b.c_d@e.f a@b@c.d x@y. @z.com",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.02.3.255 99999999999999999999.1.1.1 1.2.3 12.1.2.3x",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 1234, 4111  111111111111",
    "+1 (555) 010-9999. +1234567 +10.20.30.40 +1234567890123456 ++49 30 123456",
    "7" * 20_000 + " a@" + "b." * 20_000 + "c",
    " ".join(f"ü{n}@mail.example" for n in range(3_000)),
]


def base_spans(row):
    return [tuple(span.values()) for span in row["spans"] if span["kind"] != "term"]


def test_detects_identifiers_in_edge_case_and_random_texts(documents, rows):
    rng = random.Random(1)
    parts = [*"..+@ -(é", "a", "1", "25", "300", "b.c", "1.2.", "4111111111111111"]
    texts = (
        TRICKY_TEXTS + ["".join(rng.choices(parts, k=30)) for _ in range(500)]
        if rows
        else []
    )
    docs = documents(rows + [*enumerate(texts)])
    actual = collect_rows(sanitise(docs))
    assert len(actual) == len(rows) + len(texts)
    for row in actual:
        assert list(row) == [*docs.drop("spans").columns, "spans", "sanitised"]
        assert base_spans(row) == brute_force.identifier_spans(row["text"])
        assert (row["sanitised"] == row["text"]) == (not row["spans"])


def test_quasi_identifiers_are_generalised_or_removed(documents):
    padding = "the " * 9
    texts = [
        "Zyxwell the harpist: zed@a.example 😀 ZYXWELL",
        f"ask the harpist Zyxwell once at {padding}Zed@A.example",
        *[f"the Quill {padding}+1 10.20.30.40 4 Ombudsman"] * 2,
        *(f"the harbour {n}" for n in range(30)),
    ]
    actual = collect_rows(sanitise(documents([*enumerate(texts)])).orderBy("doc_id"))
    assert [row["sanitised"] for row in actual] == [
        "* the har*: [EMAIL] 😀 *",
        f"* the har* * * * {padding}[EMAIL]",
        *[f"the * {padding}[PHONE] *"] * 2,
        *texts[4:],
    ]
    assert [tuple(span.values()) for span in actual[0]["spans"]] == [
        ("email", 21, 34),
        ("term", 0, 7),
        ("term", 12, 19),
        ("term", 37, 44),
    ]


def test_masks_name_at_any_distance_from_identifier(documents):
    expected = {
        f"Zyxwell {'the ' * 500}a@b.example": f"* {'the ' * 500}[EMAIL]",
        f"c@d.example {'the ' * 7}Quillfeather": f"[EMAIL] {'the ' * 7}*",
        "the 4111111111111111Vex": "the *[CARD]",
        **{f"the harbour 411{n}": f"the harbour 411{n}" for n in range(30)},
    }
    actual = collect_rows(sanitise(documents([*enumerate(expected)])))
    assert {row["text"]: row["sanitised"] for row in actual} == expected


def test_threshold_applies_to_fraction_of_information_disclosed(documents):
    # "oboe" is in 4 of 32 documents and the email in 2 of those, so it discloses log(8) of the email's log(16), or 75%.
    texts = [
        "oboe a@b.example",
        "oboe, a@b.example",
        "oboe 1",
        "oboe 2",
        *(f"other {n}" for n in range(28)),
    ]
    for threshold, expected in ((0.74, "* [EMAIL]"), (0.76, "oboe [EMAIL]")):
        actual = collect_rows(
            sanitise(documents([*enumerate(texts)]), max_disclosure=threshold).orderBy(
                "doc_id"
            )
        )
        assert [actual[0]["sanitised"], actual[2]["sanitised"]] == [expected, "oboe 1"]


def test_corpus_report_uses_no_python_udfs(spark, corpus_dir, corpus):
    with recorded(spark) as executions:
        actual = {
            row["doc_id"]: row
            for row in collect_rows(queries.personal_data_spans(spark, corpus_dir))
        }
    assert "Window" in executions.plans and not re.search(
        "Python|Pandas|Arrow", executions.plans
    )
    assert len(actual) == len(corpus)
    for doc_id, text in corpus:
        spans, row = brute_force.identifier_spans(text), actual[doc_id]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialised_spans) and (spans or not row["spans"])
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
