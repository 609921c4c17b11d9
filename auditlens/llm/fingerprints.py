"""Fingerprints whose agreement estimates the weighted similarity of two texts, by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur.  For each of a fixed number of samples, every term
draws r and c from Gamma(2, 1) and b from [0, 1), all fixed by the term and the sample, and gets

    t = floor(ln(weight) / r + b),  ln(a) = ln(c) - r * (t - b) - r.

The sample of a text is the term with the smallest a, with its t.  Two texts take the same sample with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The estimated likeness deviates by up to 0.5 / sqrt(SAMPLES).
SAMPLES = 64


def _sorted_terms(text: str) -> Column:
    """Sorted 64-bit hashes of all words of a text."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.array_sort(F.transform(words, lambda word: F.xxhash64(word)))


def _runs(sorted_terms: str) -> Column:
    """The ends of the runs of equal values in a sorted array, with the value: `term, end`."""
    at = F.col(sorted_terms)
    ends = F.transform(at, lambda term, i: F.when(F.get(at, i + 1).eqNullSafe(term), None).otherwise(F.struct(term.alias("term"), (i + 1).alias("end"))))
    return F.filter(ends, lambda run: run.isNotNull())


def weighted_samples(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """`keys..., samples` (array of bigint) for each distinct value of the keys.

    A-Z count as a-z; words end at white space.  Null and blank texts have samples of 0.  Each row needs keys of its own:
    words of rows that share them are not counted together.  Words are counted within their row, so only one group of
    samples per text is kept while they are read.  If `texts` is already partitioned by some of the keys, nothing is shuffled.
    """
    runs = texts.select(*keys, _sorted_terms(text).alias("sorted")).select(*keys, _runs("sorted").alias("runs"))
    terms = (runs.select(*keys, F.explode_outer(F.transform("runs", lambda run, i: F.struct(
                 run["term"].alias("term"), (run["end"] - F.when(i > 0, F.get(F.col("runs"), i - 1)["end"]).otherwise(0)).alias("weight")))).alias("at"))
             .select(*keys, "at.term", F.log("at.weight").alias("log_weight")))

    def sample(k: int) -> Column:
        draw = F.xxhash64("term", F.lit(k))

        def uniform(bit: int) -> Column:
            return F.shiftrightunsigned(draw, bit).bitwiseAND(F.lit(4095)) + F.lit(0.5)

        # a Gamma(2, 1) variate is the sum of two exponential ones: the negative logarithm of a product of two uniform ones
        r = F.lit(2 * math.log(4096)) - F.log(uniform(0) * uniform(12))
        c = F.lit(2 * math.log(4096)) - F.log(uniform(24) * uniform(36))
        b = F.shiftrightunsigned(draw, 48) / F.lit(65536.0)
        log_a = F.log(c) - r * (F.floor(F.col("log_weight") / r + b) - b + F.lit(1.0))
        # the smallest a decides; the low bits tell terms with nearly equal a apart
        return F.shiftleft(((log_a + F.lit(64.0)) * F.lit(float(1 << 33))).cast("long"), 20).bitwiseOR(F.shiftrightunsigned(draw, 44))

    # a text without words has a null weight and so null samples; a condition here would compute each draw several times
    return (terms.groupBy(*keys).agg(*[F.min(sample(k)).alias(f"s{k}") for k in range(samples)])
            .select(*keys, F.array(*[F.coalesce(f"s{k}", F.lit(0)) for k in range(samples)]).alias("samples")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(samples: Column) -> Column:
    """Samples as a string of four hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(F.xxhash64(x).bitwiseAND(F.lit(65535)))), 4, "0")), "")


def fingerprint_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """`id, samples` of every document."""
    return weighted_samples(documents.select(id, text).repartition(id), [id], text, samples)
