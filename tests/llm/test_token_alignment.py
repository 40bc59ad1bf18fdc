import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnrisk.llm import token_alignment
from txnrisk.llm.token_alignment import align, byte_level_bytes, stretches

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "  ", "x", " x", "x ", "x  ", "a\n b", "a\n  b \t c", "a  b", "▁ x", "a ▁b", "<|endoftext|> <s> </s> <0x41>", "a\x00b \x1c c",
       "日本語 テキスト 👍🏽!! naïve Straße", "é ́x", "1234567890" * 9, "abcabc" * 40, "=" * 70 + " " * 33 + "x", "a\r\n\r\n b\x85 c　 d", "the the cat"]


def brute_force(texts):
    """Groups by the offsets where both end, from whole texts."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    byte = byte_level_bytes()
    out, held = [], []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelt = ([bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelt):
            out.append([0, 0, 0, ""])
            held.append(Counter())
            continue
        ends = [[sum(map(len, x[: i + 1])) for i in range(len(x))] for x in spelt]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(x, end, strict=True) if lo < e <= hi] for x, end in zip(ids, ends, strict=True)] for lo, hi in zip([0, *cuts], cuts)]
        digest = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append([len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(digest.encode()).hexdigest()])
        held.append(Counter((i, j) for g in groups for i in g[0] for j in g[1]))
    count = Counter(p for h in held for p in h)
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(*row[:3], h.total(), sum(n for p, n in h.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in h.items()), row[3])
            for row, h in zip(out, held, strict=True)]


def test_stretches_spell_the_text():
    for text in ODD:
        if text:
            assert "".join(" " + s for s in stretches(text)) == " " + text


def test_rows_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)
    rng = random.Random(1)
    pieces = ["the", "cats", "Zürich", "\n", " ", "\t", "x1", "...", "日本", " ", "unbelievable", "  ", "́", "ab\ncd", "<s>"]
    texts = ODD + ["".join(rng.choice([" ", " ", ""]) + rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i // 2 if i % 7 else None, t, "other column") for i, t in enumerate(texts)]
    got = align(spark.createDataFrame(rows, "doc_id long, text string, chunk string"), A, B).collect()
    want = [(r[0], *w) for r, w in zip(rows, brute_force(texts), strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_long_and_missing_texts(spark):
    long = "word after word " * 300_000
    got = align(spark.createDataFrame([(1, long), (2, None)], "doc_id long, text string"), A, B).collect()
    assert {r.doc_id: r.n_links > 900_000 for r in got} == {1: True, 2: False}
    assert align(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
