"""Rearranged documents against direct string work, on small made-up rows."""

import hashlib
import random
import re

from auditlens.llm import fill_in_middle
from auditlens.llm.fill_in_middle import Choices


def direct(doc_id, text, choices):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{choices.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= choices.percent:
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < choices.spm_percent:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_restored_texts_equal_direct_work(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(["word ", "\n", "é", "\r", "𝒳", "<", "P>"], k=rng.randint(1, 60)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "no line break"), (104, "has <S> inside\nline"), (None, "a\nb\nc"), (105, "twice\nhere\n"), (105, "twice\nhere\n"),
             (106, "x" * 400_000), (107, "line\n" * 100_000 + "end"), (108, "\n\n\n")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").repartition(5)
    for choices in (Choices(), Choices(seed=1, percent=60, spm_percent=20)):
        expected = sorted((direct(i, t, choices) for i, t in rows), key=str)
        assert {r[2] for r in expected} == {"plain", "psm", "spm"}
        assert sorted((tuple(r) for r in fill_in_middle.rearrange_documents(documents, choices).collect()), key=str) == expected
        digests = sorted((tuple(r) for r in fill_in_middle.round_trip(documents, choices).collect()), key=str)
        texts = [t or "" for _, t in rows]
        assert digests == sorted(((*direct(i, t, choices)[:5], *(hashlib.sha256(x.encode()).hexdigest() for x in (direct(i, t, choices)[5], texts[k])))
                                  for k, (i, t) in enumerate(rows)), key=str)


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.round_trip(empty).count() == 0
    assert fill_in_middle.rearrange_documents(empty).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
