"""The divergence audit against exact sums over all terms and sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd

from estatelake.llm.source_divergence import AuditSettings, audit_sources, undominated

DOCS = "doc_id long, text string, lang string, source string, term string, uses long"  # with columns used inside


def _plain(rows, least=10, top=10):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts):
            whole = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // whole for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def _rows(seed, count):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÀß中", k=rng.randint(1, 3))) for _ in range(120)] + ["The", "the", "THE"]
    rows = [(" ".join(rng.choices(words[:rng.randint(3, 123)], k=rng.randint(0, 40))) + rng.choice(["", "1x2", "_y", "\x00"]),
             rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "é", None])) for _ in range(count)]
    return rows + [(None, "en", "empty"), ("", "xx", "alone"), ("only here", "yy", "a"), ("", "yy", "b"), ("word " * 50_000, "en", "s1")]


def test_audit_matches_exact_sums(spark):
    for rows in (_rows(1, 400), _rows(2, 60), []):
        docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], DOCS)
        got = [tuple(r) for r in audit_sources(docs).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(rows)


def test_audit_with_other_settings(spark):
    rows = _rows(3, 200)
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], DOCS)
    assert {tuple(r) for r in audit_sources(docs, AuditSettings(2, 3)).collect()} == _plain(rows, 2, 3)


def test_undominated_terms_are_all_with_fewer_than_k_ahead():
    rng = random.Random(4)
    rows = [("en", rng.choice("ab"), f"t{i:03d}", rng.randint(1, 9), rng.randint(10, 30)) for i in range(700)]
    frame = pd.DataFrame(rows, columns=["lang", "source", "term", "uses", "lang_uses"])
    for k in (1, 4, 10):
        want = {r for r in rows if sum(o[1] == r[1] and o[3] >= r[3] and o[4] <= r[4] and o[2] < r[2] for o in rows) < k}
        assert set(undominated(frame, k).itertuples(index=False, name=None)) == want
