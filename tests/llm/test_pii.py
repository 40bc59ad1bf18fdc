import os
import random
import re

from txnrisk.llm import pii

# made up for the test
PHONE, CARD = "+1 (437) 555-0689", "4111 1111-1111 1111"


def plain_spans(text):
    """The patterns as they are defined, without regard to speed."""
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(x * 2 - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def test_patterns_equal_their_definition():
    rng = random.Random(6)
    bits = ["a@b.c", "x.y%", "@", ".", "_", "-", " ", "1", "23", "255", "256", "1.2.3.4", "4111111111111111", PHONE, CARD, "+", "é", "c_d@e-f.gh", "0", "\n", "٣"]
    for _ in range(20000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(12)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_repeats_share_their_label(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["alpha", "beta", "gamma", "delta"])
    number = lambda: f"555-{rng.randrange(1000, 9999)}"
    docs = [(i, f"{word()} {word()} +1 (437) {number()} {word()} row {rng.randrange(99)} {word()}") for i in range(300)]
    docs += [(1000, f"call +1 (437) 555-0689 now {word()} or later 555-0689 again"), (1001, None), (1002, ""), (None, "a@b.cd"), (1000, "same id")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, base string")
    got = pii.personal_data(frame).collect()
    assert len(got) == len(docs)
    one = next(r for r in got if r.doc_id == 1000 and r.n_phone)
    at = docs[300][1].rindex("555-0689")
    assert one.n_phone == 1 and f"phone:{at}:{at + 8}" in one.spans.split(",")
    assert sum("," in r.spans for r in got if r.doc_id is not None and r.doc_id < 300) == 0
    assert {r.spans for r in got if r.doc_id in (1001, 1002)} == {""}
    assert pii.personal_data(frame.limit(0)).count() == 0


def test_documents_keep_pattern_finds(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    text = {r.doc_id: r.text for r in docs.collect()}
    more = 0
    for r in pii.personal_data(docs).collect():
        want = [f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in plain_spans(text[r.doc_id])]
        spans = r.spans.split(",") if r.spans else []
        assert set(want) <= set(spans) and r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)
        more += len(spans) - len(want)
    assert more <= 0.5 * len(text)
    print("added", more)
