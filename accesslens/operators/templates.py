"""The few shapes behind most rejected lines.

A token that many lines share at the same place belongs to a line's shape; all
others vary and are written as ``<*>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.operators.dedupe import one_per_line
from accesslens.session import stored

VARIABLE = "<*>"


def rejected_line_templates(lines: DataFrame, percent: float = 1) -> DataFrame:
    """template, line_class, lines, covered and example_line_id of every template of rejected lines.

    A token is constant if at least ``percent`` of all rejected lines have as
    many tokens and the same one at the same place. ``covered`` is the share of
    lines whose template is at least as frequent.
    """
    classed = parse.classify(one_per_line(lines, "value"), keep_tokens=True)
    rejected = classed.where(F.col("line_class").isin(*L.REJECTED_CLASSES)).select("line_id", "line_class", "tokens", "n_tokens")
    rejected = stored(rejected, "rejected-tokens")
    total = rejected.count()

    # At each place at most 100 / percent tokens are constant, so these lists are short.
    places = rejected.select("n_tokens", F.posexplode("tokens").alias("place", "token"))
    often = places.groupBy("n_tokens", "place", "token").count().where(100 * F.col("count") >= percent * total)
    constants = often.groupBy("n_tokens").agg(F.collect_list(F.struct("place", "token")).alias("constants"))
    shown = lambda token, i: F.when(
        F.array_contains("constants", F.struct(i.alias("place"), token.alias("token"))), token
    ).otherwise(VARIABLE)
    shaped = rejected.join(constants, "n_tokens", "left").withColumn("template", F.array_join(F.transform("tokens", shown), " "))
    templates = stored(
        shaped.groupBy("template").agg(
            F.min("line_class").alias("line_class"), F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("example_line_id")
        ),
        "templates",
    )
    # Running totals over the distinct frequencies, of which there are few.
    levels = templates.groupBy("lines").agg(F.sum("lines").alias("held"))
    covered = levels.select("lines", (F.sum("held").over(Window.orderBy(F.desc("lines"))) / total).alias("covered"))
    return templates.join(covered, "lines").select("template", "line_class", "lines", "covered", "example_line_id")
