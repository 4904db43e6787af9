"""Products to offer each customer next, from what holders of the same products also hold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def next_offers(
    df: DataFrame,
    pairs: DataFrame,
    flags: Sequence[str],
    by: str = "fecha_corte",
    customer: str = "id_cliente",
    offers: int = 3,
) -> DataFrame:
    """Up to ``offers`` products per row of ``df`` that its customer lacks, the likeliest first.

    ``pairs`` is the result of ``pair_statistics`` for the same groups.  A missing product scores its
    greatest confidence over the products held, and ``por_producto`` is the one that gives it.  Ties
    go to the flag that comes first in ``flags``.  The confidences, one number per group and pair of
    products, go to every task; the rows stay where they are.
    """
    flags, n = list(flags), len(flags)
    place = {flag: i for i, flag in enumerate(flags)}
    confidence: dict = {}
    for row in pairs.select(by, "producto_a", "producto_b", "confianza_a_b", "confianza_b_a").collect():
        table = confidence.setdefault(row[by], np.zeros((n, n)))
        a, b = place[row["producto_a"]], place[row["producto_b"]]
        table[a, b], table[b, a] = row["confianza_a_b"], row["confianza_b_a"]
    names = np.array(flags, dtype=object)

    def offered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held_by_row = batch[flags].to_numpy(dtype=bool)
            codes, groups = pd.factorize(batch[by])
            for code, group in enumerate(groups):
                if group not in confidence:
                    continue
                here = codes == code
                held, customers = held_by_row[here], batch[customer].to_numpy()[here]
                best, because = np.zeros(held.shape), np.zeros(held.shape, dtype=int)
                for a in range(n):
                    score = np.where(held[:, a : a + 1], confidence[group][a], 0.0)
                    because[score > best] = a
                    best = np.maximum(best, score)
                best[held] = 0.0
                order = np.argsort(-best, axis=1, kind="stable")[:, :offers]
                row, position = np.nonzero(np.take_along_axis(best, order, axis=1) > 0)
                product = order[row, position]
                yield pd.DataFrame({
                    by: [group] * len(row), customer: customers[row], "posicion": (position + 1).astype("int32"),
                    "producto": names[product], "por_producto": names[because[row, product]],
                    "confianza": best[row, product],
                })

    holds = [F.coalesce(F.col(c) == 1, F.lit(False)).alias(c) for c in flags]
    schema = T.StructType([
        df.schema[by], df.schema[customer], T.StructField("posicion", T.IntegerType()),
        T.StructField("producto", T.StringType()), T.StructField("por_producto", T.StringType()),
        T.StructField("confianza", T.DoubleType()),
    ])
    return df.select(by, customer, *holds).mapInPandas(offered, schema)
