"""Personal data in texts: exact rules, and a classifier trained by weak supervision.

Four rules find e-mail addresses, IP addresses, payment cards and phone numbers.
Looser candidates (numbers that fail a checksum, phone numbers without a country
code, spelled-out addresses) are judged by labelers that vote or abstain: the
rules, small gazetteers and words nearby. Expectation-maximisation over all
vote patterns of the corpus estimates how reliable each labeler is, and the
resulting probabilities train a naive Bayes classifier of candidate features,
which decides about every candidate that the rules left.

Everything is a DataFrame expression. Only counts of vote patterns, a table
whose size does not depend on the corpus, reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A run of these characters can only match from its first one, or from where the
# last match ended; looking behind keeps the search linear in long runs.
_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# Gazetteers: leading digits of card issuers, and common endings of mail domains.
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
MAIL_ENDINGS = r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
# Words that announce personal data, and words that announce other numbers.
CONTEXT = r"(?i)(?:mail|call|phone|tel|fax|mobile|card|visa|contact|reach)[^\n]{0,20}$"
OTHER_CONTEXT = r"(?i)(?:version|isbn|order|serial|invoice|page|id|no)[.:# ]{0,3}$"

LABELERS = ("rule", "gazetteer", "context", "other_context", "shape")
FEATURES = ("card_length", "separated", "free_standing", "known_start", "announced")


def _found(text: Column, pattern: str, possible: Column) -> Column:
    """array<struct<start, value>> of the matches; `start` counts characters from 0.

    `possible` is a cheap test that every text with a match passes.
    """
    kind = "array<struct<start:int,value:string>>"

    def add(state: Column, part: Column) -> Column:
        start = state["place"] + F.length(part["gap"])
        match = F.array(F.struct(start.alias("start"), part["value"].alias("value")))
        return F.struct(
            (start + F.coalesce(F.length(part["value"]), F.lit(0))).alias("place"),
            F.when(part["value"].isNull(), state["out"]).otherwise(F.concat(state["out"], match)).alias("out"),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    none = F.array().cast(kind)
    places = F.aggregate(parts, F.struct(F.lit(0).alias("place"), none.alias("out")), add, lambda s: s["out"])
    return F.when(possible, places).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _accepted(kind: str, value: Column) -> Column:
    """Whether a rule's match passes its check."""
    digits = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.when(digits.between(14, 19), _luhn(value)).otherwise(False),
        "phone": digits.between(10, 15),
    }[kind]


def _passing(kind: str) -> Column:
    return F.filter(f"_{kind}", lambda m: _accepted(kind, m["value"]))


def _spans(kind: str, found: Column) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (m["start"] + F.length(m["value"])).alias("stop")
        ),
    )


def _with_candidates(docs: DataFrame) -> DataFrame:
    """doc columns with `base` spans and judged `candidates` of every text."""
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumn("_text", text).withColumn("_numeric", F.col("_text").rlike("[0-9]"))
    text, numeric = F.col("_text"), F.col("_numeric")
    possible = {"email": text.contains("@"), "ip": numeric, "card": numeric, "phone": text.contains("+") & numeric}
    for kind, pattern in _RULES.items():
        out = out.withColumn(f"_{kind}", _found(text, pattern, possible[kind]))
    possible = {"email": text.contains("at)") | text.contains("at]"), "phone": numeric}
    for kind, pattern in _LOOSE.items():
        out = out.withColumn(f"_loose_{kind}", _found(text, pattern, possible[kind]))
    base = [_spans(k, _passing(k)) for k in KINDS]
    out = out.withColumn("base", F.array_sort(F.concat(*base)))
    numbers = F.filter("_card", lambda m: F.length(_digits(m["value"])).between(13, 19))
    judged = [_judged("card", numbers), _judged("email", F.col("_loose_email")), _judged("phone", F.col("_loose_phone"))]
    judged += [_judged(k, _passing(k)) for k in ("email", "ip", "phone")]
    return out.withColumn("candidates", F.concat(*judged)).drop(
        "_numeric", *(f"_{k}" for k in KINDS), *(f"_loose_{k}" for k in _LOOSE)
    )


def _judged(kind: str, found: Column) -> Column:
    """Candidates with the labelers' votes (1, 0, or -1 to abstain) and features."""

    def judge(m: Column) -> Column:
        value, text, stop = m["value"], F.col("_text"), m["start"] + F.length(m["value"])
        digits = F.length(_digits(value))
        before = F.substring(text, F.greatest(m["start"] - 39, F.lit(1)), F.least(m["start"], F.lit(40)))
        known = value.rlike(MAIL_ENDINGS if kind == "email" else CARD_ISSUERS if kind == "card" else r"^\+|^\(")
        base = F.exists("base", lambda s: (s["start"] < stop) & (s["stop"] > m["start"]))
        alone = ~F.concat(F.substring(before, -1, 1), F.lit("|"), F.substring(text, stop + 1, F.lit(1))).rlike("[A-Za-z0-9]")
        announced = before.rlike(CONTEXT)
        plausible = {"card": digits.isin(15, 16), "phone": digits.between(10, 13)}.get(kind, F.lit(True))
        votes = {
            "rule": F.when(base, 1).otherwise(-1 if kind != "card" else 0),
            "gazetteer": known.cast("int"),
            "context": F.when(announced, 1).otherwise(-1),
            "other_context": F.when(before.rlike(OTHER_CONTEXT), 0).otherwise(-1),
            "shape": (plausible & alone).cast("int"),
        }
        features = {
            "card_length": plausible, "separated": value.rlike("[ ().-]"), "free_standing": alone,
            "known_start": known, "announced": announced,
        }
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"),
            *(votes[name].alias(name) for name in LABELERS), *(features[name].alias(f"is_{name}") for name in FEATURES),
        )

    return F.transform(found, judge)


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[tuple[float, float]], list[float]]:
    """Expectation-maximisation over (votes, count): share, (vote 1 if true, if false) and posteriors."""
    share, rates = 0.5, [(0.8, 0.2)] * len(LABELERS)
    posterior: list[float] = []
    for _ in range(rounds):
        posterior = []
        for votes, _n in patterns:
            odds = log(share / (1 - share))
            for vote, (yes, no) in zip(votes, rates, strict=True):
                if vote >= 0:
                    odds += log(yes / no) if vote else log((1 - yes) / (1 - no))
            posterior.append(1 / (1 + exp(-max(min(odds, 30), -30))))
        total = sum(n for _, n in patterns)
        true = sum(p * n for p, (_, n) in zip(posterior, patterns, strict=True))
        share = min(max((true + 1) / (total + 2), 0.01), 0.99)
        new = []
        for i in range(len(LABELERS)):
            cast = [(v[i], n, p) for (v, n), p in zip(patterns, posterior, strict=True) if v[i] >= 0]
            yes = (sum(v * n * p for v, n, p in cast) + 4) / (sum(n * p for _, n, p in cast) + 5)
            no = (sum(v * n * (1 - p) for v, n, p in cast) + 1) / (sum(n * (1 - p) for _, n, p in cast) + 5)
            new.append((min(yes, 0.999), max(no, 0.001)))
        rates = new
    return share, rates, posterior


def train_classifier(docs: DataFrame) -> dict[str, tuple[float, float]]:
    """Log-odds that each feature adds when it holds and when not; `bias` has the prior's."""
    columns = [*LABELERS, *(f"is_{f}" for f in FEATURES)]
    rows = (
        _with_candidates(docs.select("text")).select(F.explode("candidates").alias("c"))
        .groupBy(*(F.col("c")[c].alias(c) for c in columns)).count().collect()
    )
    if not rows:
        return {"bias": (-1.0, -1.0)}
    _, _, posterior = estimate_reliability([(tuple(r[name] for name in LABELERS), r["count"]) for r in rows])
    # The classifier only decides about what the rules left, so theirs is the prior.
    left = [(p, r["count"]) for p, r in zip(posterior, rows, strict=True) if r["rule"] != 1]
    share = (sum(p * n for p, n in left) + 0.5) / (sum(n for _, n in left) + 2)
    model = {"bias": (log(share / (1 - share)),) * 2}
    for name in FEATURES:
        yes = no = 1.0
        all_yes = all_no = 2.0
        for row, p in zip(rows, posterior, strict=True):
            all_yes += p * row["count"]
            all_no += (1 - p) * row["count"]
            yes += p * row["count"] * row[f"is_{name}"]
            no += (1 - p) * row["count"] * row[f"is_{name}"]
        a, b = yes / all_yes, no / all_no
        model[name] = (log(a / b), log((1 - a) / (1 - b)))
    return model


def with_spans(docs: DataFrame, model: dict[str, tuple[float, float]]) -> DataFrame:
    """`docs` with `base` and `spans`: arrays of (start, kind, stop), in order.

    kind is an index of KINDS; places count characters from 0, stop excluded.
    `spans` holds all base spans and the candidates that the model accepts and no
    base span touches. Null and empty texts have none. Repeated rows are treated alike,
    an empty table stays empty, and columns named base or spans are replaced.
    """

    def accepted(c: Column) -> Column:
        odds = F.lit(model["bias"][0])
        for name in FEATURES:
            yes, no = model.get(name, (0.0, 0.0))
            odds = odds + F.when(c[f"is_{name}"], yes).otherwise(no)
        free = ~F.exists("base", lambda s: (s["start"] < c["stop"]) & (s["stop"] > c["start"]))
        return free & (odds > 0)

    more = F.transform(
        F.filter("candidates", accepted), lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["stop"].alias("stop"))
    )
    out = _with_candidates(docs).withColumn("spans", F.array_sort(F.array_distinct(F.concat("base", more))))
    return out.drop("candidates", "_text")


def count_of(kind: str) -> Column:
    """How many base spans of a kind a text has."""
    return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: str) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def redact(docs: DataFrame, model: dict[str, tuple[float, float]]) -> DataFrame:
    """`docs` with every span of its texts replaced by its kind, such as <EMAIL>.

    Spans that overlap are replaced together, under the first one's kind. A null
    text stays null.
    """
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["place"] + 1, s["start"] - state["place"])
        out = F.when(s["start"] < state["place"], state["out"]).otherwise(F.concat(state["out"], gap, names[s["kind"]]))
        return F.struct(F.greatest(state["place"], s["stop"]).alias("place"), out.alias("out"))

    clean = F.aggregate(
        "spans", F.struct(F.lit(0).alias("place"), F.lit("").alias("out")), add,
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["place"] + 1, F.length("text"))),
    )
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    # The row travels in one column, so its names cannot clash with those used here.
    found = with_spans(docs.select(F.struct("*").alias("_row"), "text"), model)
    return found.select(*(text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
