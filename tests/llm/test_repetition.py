"""Suffix arrays, repeated passages and quality rules against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm import passages, quality
from tillroll.llm.suffixes import Suffixes


def test_suffix_arrays_match_brute_force():
    rng = np.random.default_rng(0)

    def common(x, a, b):
        n = 0
        while max(a, b) + n < len(x) and x[a + n] == x[b + n]:
            n += 1
        return n

    for _ in range(60):
        x = np.r_[rng.integers(0, rng.integers(1, 4), rng.integers(1, 40)), 99]
        suffixes, places, age = Suffixes(x), np.arange(len(x)), rng.permutation(len(x))
        longest, older = suffixes.longest_repeats(), suffixes.previous_factors(places, age)
        for i in places:
            assert longest[i] == max([common(x, i, j) for j in places if j != i], default=0)
            assert older[i] == max([common(x, i, j) for j in places if age[j] < age[i]], default=0)


def _brute(texts, length, keep_first):
    """What stays of each text when all repeated strings, or only later copies, go."""
    strings = [(t[i : i + length], d, i) for d, t in enumerate(texts) for i in range(len(t) - length + 1)]
    counts, first = Counter(s for s, _, _ in strings), {}
    for s, d, i in strings:
        first.setdefault(s, (d, i))
    gone = [[False] * len(t) for t in texts]
    for s, d, i in strings:
        if counts[s] > 1 and not (keep_first and first[s] == (d, i)):
            gone[d][i : i + length] = [True] * length
    return [bytes(b for b, g in zip(t, out, strict=True) if not g) for t, out in zip(texts, gone, strict=True)]


@pytest.mark.parametrize("crowded", [2, 256])
@pytest.mark.parametrize("keep_first", [True, False])
def test_passages_match_brute_force(documents, monkeypatch, crowded, keep_first):
    monkeypatch.setattr(passages, "ANCHOR_WINDOWS", crowded)
    monkeypatch.setattr(passages, "HAND_ROWS", crowded)
    rng = random.Random(5)

    def make(n):
        return "".join(rng.choice("abcdefghé \n") for _ in range(n))

    shared = [make(n) for n in (90, 130, 300, 99)]
    texts = [make(rng.randint(0, 200)) + rng.choice(shared)[rng.randint(0, 9) :] + make(rng.randint(0, 150)) for _ in range(40)]
    texts += [texts[3], "ab" * 150, "z" * 400, shared[0][:99], "", shared[1] + shared[1]]
    found = passages.without_repeats(documents(texts), length=100, keep_first=keep_first).collect()
    kept = {r.doc_id: bytes(r.kept) for r in found}
    want = _brute([t.encode() for t in texts], 100, keep_first)
    assert [kept[i + 1] for i in range(len(texts))] == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in found)


def test_passages_of_more_than_fifty_words(documents):
    rng = random.Random(8)

    def words(n, letters):
        return " ".join("".join(rng.choice("abcdefghé") for _ in range(letters)) for _ in range(n))

    # 51 short words take 152 bytes, 50 long ones 600.
    short, long = words(51, 2), words(50, 11)
    texts = [f"{words(9, 5)} {part} {words(9, 5)}" for part in (short, short, long, long)]
    cut = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(None, documents(texts), "").collect()}
    assert [cut[i] for i in (1, 3, 4)] == [texts[0], texts[2], texts[3]]
    assert cut[2].split() == texts[1].replace(short, "").split()


def test_passages_of_odd_documents(odd_documents):
    # The library's own column names may be taken.
    odd_documents = odd_documents.selectExpr("*", "1 _row", "2 _spans", "3 doc", "4 likely", "5 _key")
    cut = passages.drop_repeats(odd_documents, 400)
    assert cut.columns == odd_documents.columns
    assert {tuple(r)[5:] for r in cut.collect()} == {(1, 2, 3, 4, 5)}
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] is None and texts[5] == "Same words here again today" and len(texts[7]) < 420
    assert passages.without_repeats(odd_documents.limit(0)).count() == 0


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_match_brute_force(documents):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b\n", "é<", "c\x1c", "\x0b", "d "]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [None, " ".join(f"w{i % 60}" for i in range(120)), " ".join(f"w{i}" for i in range(300))]
    rows = sorted(quality.with_quality(documents(texts)).collect())
    assert [tuple(r)[1:6] for r in rows] == [_counts(t or "") for t in texts]
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)
    assert not rows[-3].kept and not rows[-2].kept and rows[-1].kept
    assert rows[-2].longest_repeat == 60
    assert quality.with_quality(documents(["a"]).limit(0)).count() == 0
