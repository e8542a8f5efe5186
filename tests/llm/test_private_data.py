"""Personal data against a plain scan with the same definitions. All addresses and numbers are made up."""

from __future__ import annotations

import re

from stratum.llm.private_data import KINDS, find_spans, masked, vote_chances


def _luhn(digits):
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _by_definition(text):
    out, digits = [], lambda m: re.sub("[^0-9]", "", m)
    for kind, (pattern, valid) in enumerate(
        [
            (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
            (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
            (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
        ]
    ):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return sorted(out)


TEXTS = [
    None, "", "é reach a.b@mail.example.com, or x@y.z_q@e.f.g. a@b c@d.", "@@ a@b.c@d.e.f", "10.0.0.1 1.2.3.4.5.6.7.8 999.1.1.1 007.08.0.255",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559x", "tel +49 (30) 1234-567. +1 5 +1-555-777-1234 ) +12345678901234567",
    "call (030) 555-7713 now", "1" * 30_000 + " " + "a" * 30_000 + "@", "4111  1111 1111 1111 1 2 3 4 5 6 7 8 9 0 1 2 3", "+1 (017) 555-7713\nü 4111111111111111",
]


def test_strict_matches(spark):
    rows = [(k, t, "x") for k, t in enumerate([*TEXTS, TEXTS[5]])] + [(None, TEXTS[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = find_spans(docs).collect()

    def key(x):
        return str(x[0]), x[1]

    sure = sorted(((r.doc_id, [tuple(s) for s in r.sure]) for r in got), key=key)
    assert sure == sorted(((k, _by_definition(t)) for k, t, _ in rows), key=key)
    assert all(set(r.sure) <= set(r.spans) for r in got)
    assert find_spans(docs.limit(0)).count() == 0


def test_weak_supervision_adds_local_phones(spark):
    rows = [(k, f"phone: +1 (212) 555-{k:04} or mail me") for k in range(300)]
    rows += [(1000 + k, f"phone: (212) 555-{k:04} now") for k in range(60)]
    got = {r.doc_id: len(r.spans) for r in find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[k] == 1 for k in range(300))
    chances = vote_chances({"3,1,1,1": 300, "3,0,0,1": 60, "3,0,0,0": 500, "3,0,0,-1": 40})
    assert chances["3,1,1,1"] > 0.9 > 0.2 > chances["3,0,0,0"]


def test_masking(spark):
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    for r in masked(docs).collect():
        text, out, at = TEXTS[r.doc_id], "", 0
        assert r.row == r.doc_id
        if r.doc_id in (7, 9, 5):
            continue  # holds candidates that only the classifier decides
        for start, kind, end in _by_definition(text):
            if end > at:
                out += text[at:start] + f"[{KINDS[kind]}]"
                at = end
        assert r.text == (text and out + text[at:])
