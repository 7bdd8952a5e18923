"""Mix sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import settle

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 256  # documents of similar size are taken once more or not in so many groups a source


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): shares of ``total`` by weight.

    A share above ``max_epochs`` times its source's size is clamped there and
    the excess goes to the others by weight, until none is above.  Each round
    brings back three sums, however many sources there are.
    """
    cap, share = F.col("source_size") * F.lit(float(max_epochs)), 0.0
    clamped, before = F.lit(False), None
    while True:
        count, held, weight = sources.agg(
            F.count_if(clamped), F.sum(F.when(clamped, cap).otherwise(0.0)), F.sum(F.when(clamped, 0.0).otherwise(F.col("weight")))
        ).first()
        if count == before or not weight:
            break
        before, share = count, max(0.0, total - held) / weight
        clamped = F.col("weight") * F.lit(share) >= cap
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(share), cap))


def choose_slices(slices: pd.DataFrame) -> pd.DataFrame:
    """Choose about ``part`` of one source's words, slice by slice, large documents first.

    A slice is taken when that brings the words taken so far closer to their
    share of the words seen, so small documents make up for what large ones miss.
    """
    slices = slices.sort_values(["scale", "slice"], ascending=[False, True], ignore_index=True)
    seen = taken = 0
    extra = []
    for words, part in zip(slices["words"], slices["part"]):
        seen += words
        extra.append(int(taken + words / 2 < part * seen))
        taken += words * extra[-1]
    out = slices[["source", "scale", "slice"]].set_axis(["mixed", "chosen_scale", "chosen_slice"], axis=1)
    return out.assign(extra=extra)


def mix(
    documents: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """(id, source, size, source_size, target, repetitions) of every row.

    ``weights`` holds (source, weight), null being a source like any other; a
    source that it lacks gets no words.  All sources together keep their total
    size in words.  Every document is taken the whole number of times that its
    source's target allows; a seeded choice of documents is taken once more, so
    that the words taken come near the target.  Null and empty texts have size
    zero.  Rows that agree in id and text are chosen alike.
    """
    rows = settle(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = settle(
        sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")
        ),
        "sources",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    filled = water_fill(sources, float(total), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(epochs + 1e-9)
    plan = settle(
        filled.select(
            F.col("source").alias("mixed"), "source_size", "target", whole.alias("whole"), F.greatest(epochs - whole, F.lit(0.0)).alias("part")
        ),
        "targets",
    )
    rows = rows.join(plan, rows["source"].eqNullSafe(plan["mixed"])).drop("mixed")
    # A slice holds documents of similar size that the seed puts next to each other.
    rows = rows.withColumns(
        {"scale": F.floor(F.log2(F.col("size") + 1)), "slice": F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(SLICES))}
    )
    slices = rows.groupBy("source", "scale", "slice").agg(F.sum("size").alias("words"), F.any_value("part").alias("part"))
    chosen = slices.groupBy("source").applyInPandas(
        choose_slices, "mixed string, chosen_scale long, chosen_slice long, extra int"
    )
    joined = rows.join(
        chosen,
        rows["source"].eqNullSafe(chosen["mixed"]) & (rows["scale"] == chosen["chosen_scale"]) & (rows["slice"] == chosen["chosen_slice"]),
    )
    return joined.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.col("extra")).cast("int").alias("repetitions"),
    )


def rotating_weights(documents: DataFrame, source_column: str = "source", cycle: int = 3) -> DataFrame:
    """(source, weight): sources by code point, null last, weigh 1 to ``cycle`` in turn."""
    names = documents.select(F.col(source_column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))
