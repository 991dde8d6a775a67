import hashlib
import re

from cadenza.llm import personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))):
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


# All addresses and numbers below are made up for the test.
TEXTS = [
    None, "", "plain", "a@b.c%x@d.e f@g", "É𝄞 me.you+1@mail-3.example.com, 10.0.0.1 and 10.0.0.256 or 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 000000000.1.1.1", "+1 (372) 555-01-23 +12 3 ++49 30 1234567)",
    "@@a@@b@c.d@e.f", "x" * 50_000 + "@", "1" * 30_000, "7.7.7.7\n+1 234 567 890 4111111111111111", "1.2.3.40000000000000000000000000000000000000000001",
]


def test_base_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(1, "a@b.c"), (None, "a@b.c")], "doc_id long, text string").selectExpr("*", "7 AS row")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.span_report(docs).collect())
    want = []
    for name, text in list(enumerate(TEXTS)) + [(1, "a@b.c"), (-1, "a@b.c")]:
        spans = expected(text)
        want.append((name, hashlib.sha256(",".join(spans).encode()).hexdigest(), *[sum(s.startswith(k) for s in spans) for k in BASE]))
    assert got == sorted(want)
    assert personal_data.span_report(docs.limit(0)).count() == 0


def test_terms_that_point_at_a_value_are_hidden(spark):
    rows = [(i, f"the captain Zebulon wrote from z@ship.example today {i}") for i in range(5)]
    rows += [(10 + i, f"the captain wrote today about {w}") for i, w in enumerate(["rain", "wind", "sun", "sea", "land"] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert hidden[0] == "the captain [...] wrote [...] [email] today 0"
    assert hidden[10] == rows[5][1]


def test_disclosing_terms_are_hidden_in_whole_texts_and_in_texts_without_the_value(spark):
    # Names and addresses are made up for the test.
    far = " and so on" * 40
    rows = [(i, f"Dear Xu,{far} {i} write to office@xu-trade.example") for i in range(4)]
    rows += [(4, "XU met Anna. Xu2 and Xulong did not."), (5, "office@xu-trade.example"), (6, None), (7, "")]
    rows += [(10 + i, f"Dear Anna,{far} we write about number {i}") for i in range(40)]
    # Copies of one text say nothing about its words.
    rows += [(60 + i, "Only Quentin wrote to q@copy.example") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert hidden[0] == f"Dear [...],{far} 0 write to [email]"
    assert hidden[4] == "[...] met Anna. Xu2 and Xulong did not."
    assert (hidden[5], hidden[6], hidden[7]) == ("[email]", None, "")
    assert hidden[10] == rows[8][1] and hidden[60] == "Only Quentin wrote to [email]"


def test_a_long_list_of_terms_gives_the_same_spans(spark, monkeypatch):
    rows = [(i, f"Zebulon wrote from z@ship.example {i}") for i in range(5)] + [(9 + i, f"rain wrote {i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    short = sorted(personal_data.span_report(docs).collect())
    monkeypatch.setattr(personal_data, "SHORT_LIST", -1)
    assert sorted(personal_data.span_report(docs).collect()) == short
    assert sum(r.n_term for r in short) == 10  # Zebulon and from
