"""Trained operators: held-out accuracy, normalised probabilities, rules against regular expressions."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import personal_data, suffix_tree_lm, toxicity


def _prose(rng, n):
    return " ".join("".join(rng.choice(["ta", "ri", "mon", "el", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_toxicity_on_held_out_documents(spark, documents, odd_documents):
    rng = random.Random(4)
    # Made-up insults mark the toxic documents.
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [_prose(rng, 80) + (f" {rng.choice(['Grobnak,', 'zifflebum', 'zifflebums'])} " + _prose(rng, 9)) * bad for bad in labels]
    docs = documents(texts)
    known = spark.createDataFrame([(i + 1, bad) for i, bad in enumerate(labels)], "doc_id long, toxic int")
    model = toxicity.train_from_labels(docs, known)
    scored = toxicity.with_scores(docs, model).join(known, "doc_id").where(toxicity.held_out()).collect()
    assert len(scored) > 80 and all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    clean = toxicity.without_toxic(docs, model)
    assert clean.columns == docs.columns and abs(clean.count() - labels.count(0)) < 5
    odd = toxicity.with_scores(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score < 0.5 for r in odd)
    nothing = toxicity.train_from_labels(docs, known.limit(0))
    assert toxicity.without_toxic(docs, nothing).count() == len(texts)


def test_language_scores(documents, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "COMMON_GRAMS", 5)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["New York", "old town", "in the", f"w{rng.randint(0, 500)}"]) for _ in range(60)) for _ in range(80)]
    texts += [None, "", "Unknown new york"]
    docs = documents(texts)
    rows = sorted(suffix_tree_lm.text_scores(docs, F.col("doc_id") <= 60).collect())
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    seen = Counter(w for t in tokens[:60] for w in t)
    total = sum(seen.values())
    for row, words in zip(rows, tokens, strict=True):
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert abs(row.base_score - base) < 1e-6 and row.held_out == (row.doc_id > 60)
    held = [r for r in rows if 60 < r.doc_id <= 80]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 100  # "york" follows "new"
    assert suffix_tree_lm.text_scores(docs.limit(0), F.lit(True)).count() == 0


class _PlainTree:
    """The same tree from plain counts."""

    def __init__(self, texts, depth=4):
        self.n, self.left = Counter(), {}
        for text in texts:
            words = [*text.split(), None]
            self.n.update(tuple(words[i : i + size]) for size in range(1, depth + 2) for i in range(len(words) - size + 1))
        self.words = [g[0] for g in self.n if len(g) == 1]
        self.total = sum(self.n[w,] for w in self.words)
        for context in sorted((g for g, n in self.n.items() if n >= 32 and len(g) <= depth and g[-1]), key=len):
            seen = {w: self.n[*context, w] for w in self.words if self.n[*context, w] >= 2}
            total, above = self.n[context], {w: self.chance(context[1:], w) for w in seen}
            own = {w: (n + 50 * above[w]) / (total + 50) for w, n in seen.items()}
            left = max(1 - sum(own.values()), 1e-12) / max(1 - sum(above.values()), 1e-12)
            gain = sum(n * math.log(own[w] / above[w]) for w, n in seen.items()) + (total - sum(seen.values())) * math.log(left)
            if gain > (len(seen) + 1) * math.log(total) / 2:
                self.left[context] = left, own

    def chance(self, context, word):
        if not context:
            return (self.n[word,] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))
        left, own = self.left.get(context, (1, {}))
        return own.get(word) or left * self.chance(context[1:], word)


def test_states_of_the_tree_are_distributions(documents, monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a b c", "b a", "d", "c b a d", f"w{rng.randint(0, 99)}"]) for _ in range(200)) for _ in range(20)]
    tree = _PlainTree(texts[:15])
    assert {len(c) for c in tree.left} == {1, 2, 3, 4}
    for context in tree.left:
        assert abs(sum(tree.chance(context, w) for w in [*tree.words, "unknown"]) - 1) < 1e-9
    for common in (0, 20, 10_000):
        monkeypatch.setattr(suffix_tree_lm, "COMMON_GRAMS", common)
        for row in suffix_tree_lm.text_scores(documents(texts), F.col("doc_id") <= 15).collect():
            words = [*texts[row.doc_id - 1].split(), None]
            want = sum(math.log10(tree.chance(tuple(words[max(i - 4, 0) : i]), w)) for i, w in enumerate(words))
            assert abs(row.score - want) < 1e-6


def test_rare_and_long_contexts_count_in_a_large_corpus(documents):
    rng = random.Random(2)
    # Only the word three places back tells what follows "of the".
    phrases = ["north of the river", "south of the forest"]
    texts = [" ".join([*(f"w{rng.randint(0, 3000)}" for _ in range(1500)), rng.choice(phrases)]) for _ in range(120)]
    docs = documents([*texts, "north of the river", "north of the forest"])
    right, wrong = (r.score for r in sorted(suffix_tree_lm.text_scores(docs, F.col("doc_id") <= 120).collect())[-2:])
    assert right > wrong + 0.4


def test_scoring_stores_nothing_of_the_scored_texts(documents, monkeypatch):
    stored, tables = suffix_tree_lm.stored, []
    monkeypatch.setattr(suffix_tree_lm, "COMMON_GRAMS", 0)
    monkeypatch.setattr(suffix_tree_lm, "stored", lambda df, purpose: tables.append(stored(df, purpose)) or tables[-1])
    rows = []
    for more in (0, 30):
        tables.clear()
        docs = documents(["a b c d"] * 10 + ["d c b a"] * more)
        assert suffix_tree_lm.text_scores(docs, F.col("doc_id") <= 10, max_depth=1).count() == 10 + more
        rows.append(sum(t.count() for t in tables))
    assert rows[0] == rows[1] > 0


RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_rules_match_plain_search(documents):
    rng = random.Random(3)
    # Made-up addresses and numbers; the card is a public test number.
    parts = ["é@b.c", "a.b@c-d.org", "x@y", "@", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-9999", "+", "12", ".", " ", "-", "ü", "_%", "001.2.3.255"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(300)] + [None, "", "1" * 5000, "a" * 5000, "1.1." * 900]
    docs = documents(texts)
    model = personal_data.train_classifier(docs)
    found = personal_data.with_spans(docs, model).select("doc_id", personal_data.span_text("base").alias("base"), personal_data.span_text("spans").alias("spans"))
    for row, text in zip(sorted(found.collect()), texts, strict=True):
        spans = sorted(
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, rule) in enumerate(RULES.items()) for m in re.finditer(rule, text or "") if _passes(kind, m[0])
        )
        assert row.base == ",".join(s for _, _, s in spans)
        assert set(filter(None, row.base.split(","))) <= set(row.spans.split(","))


def test_redaction_keeps_rows_and_columns(documents, odd_documents):
    docs = documents(["Mail ann@example.org or +1 (555) 010-9999 now", "nothing"])
    model = personal_data.train_classifier(docs)
    assert [r.text for r in sorted(personal_data.redact(docs, model).collect())] == ["Mail <EMAIL> or <PHONE> now", "nothing"]
    assert sorted(map(str, personal_data.redact(odd_documents, model).collect())) == sorted(map(str, odd_documents.collect()))
