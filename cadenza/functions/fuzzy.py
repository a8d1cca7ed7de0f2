"""Fuzzy token-set similarity as a native Spark expression.

The score compares two texts as sets of tokens, 0 to 100:

1. Delete code points 128-255, lower-case and split on runs of characters
   that are neither letters nor digits; the distinct tokens form sets A and B.
   If either is empty the score is 0.
2. ``t0`` is the sorted intersection joined by spaces, ``t1`` is ``t0`` then
   the sorted ``A - B``, ``t2`` is ``t0`` then the sorted ``B - A``.
3. ``ratio(u, v) = 100 * (1 - (|u| + |v| - 2 LCS(u, v)) / (|u| + |v|))``.
4. The score is the largest of the three pairwise ratios, rounded half to even.

Only one longest common subsequence is needed, between ``x = A - B`` and
``y = B - A`` joined: the two ratios against ``t0`` follow from lengths.  It is
found with one bit per character of ``x`` in an Arrow-batched function, whose
cost is len(y) operations on a number of len(x) bits; all else is built-in
expressions.  ``with_token_set_ratio`` adds the score as a column of a
DataFrame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def token_set(text) -> Column:
    """Distinct tokens of a text after deleting code points 128-255 and lower-casing."""
    t = F.lower(F.regexp_replace(F.coalesce(_c(text), F.lit("")), r"[\x{80}-\x{ff}]", ""))
    return F.array_distinct(F.filter(F.split(t, r"[^\p{L}\p{N}]+"), lambda s: s != F.lit("")))


def longest_common(x: str, y: str) -> int:
    """Length of the longest common subsequence of two strings."""
    places: dict[str, int] = {}
    for i, char in enumerate(x):
        places[char] = places.get(char, 0) | 1 << i
    full = rest = (1 << len(x)) - 1  # a zero for each step of the subsequence
    for char in y:
        same = rest & places.get(char, 0)
        rest = (rest + same | rest - same) & full
    return len(x) - rest.bit_count()


@pandas_udf(IntegerType())
def lcs_length(x: pd.Series, y: pd.Series) -> pd.Series:
    """Length of the longest common subsequence of two string columns."""
    return pd.Series([longest_common(a or "", b or "") for a, b in zip(x, y)], dtype="int32")


def _ratio(common: Column, total: Column) -> Column:
    """100 * (1 - distance / total) where distance = total - 2 * common; 0 for empty strings."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - (total - F.lit(2) * common).cast("double") / total.cast("double"))
    )


def with_token_set_ratio(df: DataFrame, a, b, name: str = "score") -> DataFrame:
    """``df`` with column ``name``: the token-set similarity of ``a`` and ``b`` (see module doc).

    The intermediate values are computed in successive projections, each once
    per row, rather than as one expression that repeats them.
    """
    tmp = {k: f"__tsr_{k}" for k in ("ta", "tb", "inter", "x", "y", "lcs")}
    c = {k: F.col(v) for k, v in tmp.items()}
    out = df.withColumns({tmp["ta"]: token_set(a), tmp["tb"]: token_set(b)})
    out = out.withColumns({
        tmp["inter"]: F.array_sort(F.array_intersect(c["ta"], c["tb"])),
        tmp["x"]: F.array_join(F.array_sort(F.array_except(c["ta"], c["tb"])), " "),
        tmp["y"]: F.array_join(F.array_sort(F.array_except(c["tb"], c["ta"])), " "),
    })
    out = out.withColumn(tmp["lcs"], lcs_length(c["x"], c["y"]))
    n = F.length(F.array_join(c["inter"], " "))
    lx, ly = F.length(c["x"]), F.length(c["y"])
    shared = F.size(c["inter"]) > 0
    g = F.when(shared, F.lit(1)).otherwise(F.lit(0))
    r12 = _ratio(n + g + c["lcs"], F.lit(2) * (n + g) + lx + ly)
    r01 = _ratio(n, F.lit(2) * n + g + lx)
    r02 = _ratio(n, F.lit(2) * n + g + ly)
    best = F.when(shared, F.greatest(r12, r01, r02)).otherwise(r12)
    score = (
        F.when((F.size(c["ta"]) == 0) | (F.size(c["tb"]) == 0), F.lit(0.0))
        .when(shared & ((lx == 0) | (ly == 0)), F.lit(100.0))
        .otherwise(best)
    )
    return out.withColumn(name, F.rint(score).cast("int")).drop(*tmp.values())
