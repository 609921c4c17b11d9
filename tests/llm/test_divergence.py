"""Source divergence against dense sums over every source and term, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

from auditlens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, least, top):
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, terms = lang or "", source or "", TERM.findall(lower(text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(source):
            total = sum(counts[lang, source][t] for t in kept)
            return {t: 1 + 10**9 * (counts[lang, source][t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(s) for s in [*names, None]}
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in names - {s}]
            terms = [(-((p[s][t] - p[None][t]) ** 2 // p[None][t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > p[None][t]]
            out |= {(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])}
    return out


def test_divergence_equals_dense_sums(spark):
    rng = random.Random(7)
    words = ["the", "The", "été", "ÉTÉ", "a1b", "x", "ß", "naïve", "zu", "in_out", "ﬁn", "日本", "𝒳"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", None, "é"]), " ".join(rng.choices(words, range(1, 14), k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("en", "blank", None), ("en", "blank", ""), ("en", "digits", "12 34"), ("fr", "only", "un un un"), ("it", "a", "uno"), ("it", "b", "due"),
             ("en", "long", "the " * 50_000), ("en", "long", "the " * 50_000)]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, p int")
    for top in (3, 200):
        found = [tuple(r) for r in divergence.source_divergence(documents, top_terms=top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, 3, top)


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert divergence.source_divergence(empty).count() == 0
