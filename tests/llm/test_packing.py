import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from txnrisk.llm.packing import SEQUENCE_TOKENS, WordTokenizer, best_fit, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD_TEXTS = ["", " ", "a\x1cb c", "It's  we're THE 123 a1b2 !?!", "é é Straße ΑΣ Σ", "tab\tnew\nline\r\x85x",
             "<|endoftext|> x<|endoftext|>y", "日本語 テキスト 👍🏽!!", "ab​cd ́x", "İi ŉ"]


def test_ids_by_words_equal_ids_of_whole_texts():
    whole = Tokenizer.from_file(VOCABULARY)
    want = [x.ids for x in whole.encode_batch(ODD_TEXTS, add_special_tokens=False)]
    words = WordTokenizer(VOCABULARY)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in words.ids(ODD_TEXTS)] == want


def sequential_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_rounds_fill_sequences_as_sequential_best_fit_does():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.choice([rng.randrange(1, 41), 7, 13]) for _ in range(rng.randrange(0, 80))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        used = defaultdict(list)
        for n, runs in best_fit(counts, 40).items():
            for i, (rank, first, each, start) in enumerate(runs):
                stop = runs[i + 1][0] if i + 1 < len(runs) else counts[n]
                for k in range(stop - rank):
                    used[first + k // each].append((start + k % each * n, n))
        for taken in used.values():
            end = 0
            for start, n in sorted(taken):
                assert start == end
                end += n
            assert end <= 40
        assert sorted(40 - sum(n for _, n in x) for x in used.values()) == sequential_best_fit(lengths, 40)


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr("txnrisk.llm.packing.RANKED_TOGETHER", 5)
    rng = random.Random(4)
    texts = ODD_TEXTS + [None, None] + [" ".join(rng.choice(["a", "the", "of", "zebra"]) for _ in range(n)) for n in (5000, 2047, 2048, 4095, *range(1, 900, 30))] + ["a b"] * 23
    docs = [(i // 2 if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    got = pack(spark.createDataFrame(docs, "doc_id long, text string, length string"), VOCABULARY).collect()
    whole, want = Tokenizer.from_file(VOCABULARY), []
    for doc, text, _ in docs:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        for n, a in enumerate(range(0, len(ids), SEQUENCE_TOKENS)):
            part = np.array(ids[a: a + SEQUENCE_TOKENS], "<u4")
            want.append((str(doc), n, a, len(part), zlib.crc32(part.tobytes())))
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == sorted(want)
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for taken in by_sequence.values():
        end = 0
        for start, n in sorted(taken):
            assert start == end
            end += n
        assert end <= SEQUENCE_TOKENS
    assert len(by_sequence) == len(sequential_best_fit([x[3] for x in want], SEQUENCE_TOKENS))
    assert pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
