"""Remove lines that many sites share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line on this many sites is boilerplate.
SITES = 10
# Sketch estimates this close to the threshold, as a share of it, are counted exactly.
DOUBT = 0.2
# Every character that Unicode counts as white space.
SPACES = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def _key(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def boilerplate_lines(documents: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes of lines, white space around them aside, that occur on ``sites`` distinct sources or more.

    Each task summarises the sources of a line in a sketch of fixed size, and
    the sketches merge, so a line found everywhere is no heavier than others.
    Lines whose estimate lies near the threshold get an exact count. A null
    source counts as one source; blank lines are never boilerplate.
    """
    lines = documents.select(F.coalesce("source", F.lit("")).alias("site"), F.explode(_lines(F.col("text"))).alias("line")) \
        .where(_stripped(F.col("line")) != "").select("site", _key(F.col("line")).alias("key"))
    spread = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("estimate")) \
        .where(F.col("estimate") >= (1 - DOUBT) * sites)
    sure = F.col("estimate") > (1 + DOUBT) * sites
    exact = lines.join(spread.where(~sure).select("key"), "key", "left_semi").distinct() \
        .groupBy("key").count().where(F.col("count") >= sites)
    return spread.where(sure).select("key").unionByName(exact.select("key"))


def remove_boilerplate(documents: DataFrame, sites: int = SITES, count_column: str | None = "removed_lines") -> DataFrame:
    """The documents without their boilerplate lines, and how many lines that were.

    All other lines stay as they are, in order, and so do texts without such
    lines. Null texts stay null. A ``n_chars`` column is brought up to date,
    and ``count_column`` takes the place of a column of that name.
    """
    found = documents.select("doc_id", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _key))).alias("key")) \
        .join(boilerplate_lines(documents, sites), "key") \
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys"))
    # The documents' own columns travel in one, so their names can't clash with those added here.
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    lines = _lines(F.col("row.text"))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("keys"), _key(line)))
    changed = joined.select("row", F.when(F.col("keys").isNotNull(), kept).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    out = {"text": text}
    if "n_chars" in documents.columns:
        out["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    removed = F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0)).cast("long")
    counted = [removed.alias(count_column)] if count_column else []
    return changed.select(*(out.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns if c != count_column), *counted)
