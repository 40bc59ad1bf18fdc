import random
from collections import defaultdict
from itertools import combinations

from txnrisk.llm.line_dedup import AGREEING, LEADING_WORDS, MIN_DOCUMENTS, MIN_WORDS, STRETCHES, cleaned_documents


def test_recurring_templates_go_and_the_rest_stays(spark):
    rng = random.Random(1)
    own = lambda n=12: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}x" for _ in range(n))
    passage = own(55)
    page = lambda i: f"Page {i} of 90 printed on day {i * 7}"
    signed = lambda name: f"This page was last edited by {name} and is free to use"
    names = ["ann", "bob", "cho", "dee", "eva", "fay"]
    docs, want = [], []
    for i in range(6):
        a, b = own(), own(30)
        docs.append((i, f"{a}\n{passage}\n{b}\n{page(i)}\n{signed(names[i])}\nBye now"))
        want.append((i, 6, 3, f"{a}\n{b}\nBye now"))
    rare = own(20)
    for i in range(10, 10 + MIN_DOCUMENTS - 1):
        text = f"{rare}\n\n{own()}"
        docs.append((i, text))
        want.append((i, 3, 0, text))
    copy = "\n".join(own() for _ in range(4))
    for i in range(20, 30):  # copies stay whole
        docs.append((i, copy))
        want.append((i, 4, 0, copy))
    odd = [(40, None), (41, ""), (None, "one line"), (42, f"{own()}\r\n  {own()}  ")]
    docs += odd + [docs[0]]
    want += [(i, len(t.split("\n")) if t is not None else 0, 0, t) for i, t in odd] + [want[0]]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, line string, n int")
    got = cleaned_documents(frame)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert cleaned_documents(frame.limit(0)).count() == 0


def test_edited_copies_stay_whole_and_short_boilerplate_goes(spark):
    rng = random.Random(2)
    own = lambda n: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    base = [own(30) for _ in range(16)]
    notice = "\n".join(own(20) for _ in range(3))
    copies = []
    for i in range(8):
        lines = list(base)
        for at in (i, i + 8):
            lines[at] = f"changed{chr(97 + i)} {lines[at]}"
        copies.append((i, "\n".join(lines)))
    pages = [(i, own(60)) for i in range(10, 40)]
    docs = copies + [(i, f"{text}\n{notice}") for i, text in pages] + [(50, f"{notice}\nBye now")]
    got = cleaned_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == dict(copies + pages + [(50, "Bye now")])


def test_a_leaf_holds_several_templates(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    rest = {kind: [word() for _ in range(9)] for kind in "ab"}
    docs = []
    for i in range(16):
        words = list(rest["ab"[i % 2]])
        words[4] = word()
        docs.append((i, f"{' '.join(word() for _ in range(20))}\nPosted by user {' '.join(words)}"))
    got = cleaned_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: text.split("\n")[0] for i, text in docs}


def recurring_by_hand(docs):
    """Lines to drop from documents that are no copies of each other, by comparing words in place."""
    def templates(line):
        words = line.split()
        words = ["*" if any(c.isdigit() for c in w) else w for w in words]
        after = len(words) - LEADING_WORDS
        cuts = [LEADING_WORDS + after * i // STRETCHES for i in range(STRETCHES + 1)]
        yield tuple(words)
        for i, j in combinations(range(STRETCHES), 2):
            open_ = {*range(cuts[i], cuts[i + 1]), *range(cuts[j], cuts[j + 1])}
            if len(words) - len(open_) >= AGREEING * len(words):
                yield i, j, tuple(None if k in open_ else w for k, w in enumerate(words))

    seen = defaultdict(set)
    for i, text in docs:
        for line in text.split("\n"):
            if len(line.split()) >= MIN_WORDS:
                for t in templates(line):
                    seen[t].add(i)
    return {i: "\n".join(line for line in text.split("\n") if len(line.split()) < MIN_WORDS or
                         all(len(seen[t]) < MIN_DOCUMENTS for t in templates(line))) for i, text in docs}


def test_same_lines_as_comparing_all(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    docs = []
    for i in range(60):
        lines = [" ".join(word() for _ in range(80))]
        for _ in range(4):
            n = rng.choice([3, 4, 5, 6, 9, 14])
            lines.append(" ".join(["see", "also", "the"][:n] + [rng.choice(["red", "red", "red", "big", "old", "7th"]) for _ in range(n - 3)]))
        docs.append((i, "\n".join(lines)))
    want = recurring_by_hand(docs)
    got = cleaned_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want
    dropped = sum(len(text.split("\n")) for _, text in docs) - sum(len(text.split("\n")) for text in want.values())
    assert 40 < dropped < 220


def test_no_python_in_the_plan(spark, capsys):
    cleaned_documents(spark.createDataFrame([(1, "some words on a line")], "doc_id long, text string")).explain("extended")
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan
