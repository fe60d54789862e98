"""Divergence of sources against a plain count of every document."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from linkhoard.llm import source_audit
from tests.conftest import data_root


def expected(rows, least=10, top=10):
    documents, uses, result = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words]
        documents[lang].update(set(words))
        uses[lang, source].update(words)
    for lang, held in documents.items():
        terms = [t for t, n in held.items() if n >= least]
        sources = {s: c for (l, s), c in uses.items() if l == lang}
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[t] for t in terms) + 2 * len(terms)) for t in terms}
        whole = share(sum(sources.values(), Counter()))
        shares = {s: share(c) for s, c in sources.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in terms), o) for o, q in shares.items() if o != s]
            words = [(-apart(p[t], whole[t]), t) for t in terms if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))),
                                ("term", sorted(words, key=lambda x: (x[0], x[1].encode()))[:top])):
                result += [(lang, s, part, item, -v, k) for k, (v, item) in enumerate(found, 1)]
    return sorted(result)


def test_sources_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["the", "Été", "don't", "日本", "x1y", "RARE"] + [rng.choice("abc") + rng.choice("xyz") for _ in range(6)]
    rows = [(" ".join(rng.choices(words, range(12, 0, -1), k=rng.randrange(30))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "S1", None])) for _ in range(200)]
    rows += [("one copy of many the THE", "en", f"s{i % 5}") for i in range(300)]
    rows += [(None, "xx", "empty"), ("", "xx", "other"), ("few words", "yy", "alone"), ("12 34", "en", "digits"),
             ("the " * 50000, "en", "long")]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, source_audit.compare_sources(docs).collect())) == expected(rows)
    assert source_audit.compare_sources(docs.limit(0)).count() == 0


def test_stored_documents_equal_a_plain_count(spark):
    root = data_root("odd")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, source_audit.corpus_sources(spark, root).collect())) == expected(rows)
