"""Per-document feed statistics over the items table.

Every statistic here is per fetched document (``fetch_id``).  A document's
items all come from one input row, so the partial aggregate inside each task is
already complete and the exchange only moves one small row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.arrays import bind
from feedlens.functions.dates import format_pub_date, minutes_between


def category_counts(item_rows: DataFrame) -> DataFrame:
    """``(fetch_id, category, n)``: occurrences, a repeat within an item counting twice."""
    return (
        item_rows.select("fetch_id", F.explode("categories").alias("category"))
        .groupBy("fetch_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_list_counts(item_rows: DataFrame) -> DataFrame:
    """``(fetch_id, categories, n)``: items per whole ordered category list."""
    return item_rows.groupBy("fetch_id", "categories").agg(F.count(F.lit(1)).alias("n"))


def top_categories(item_rows: DataFrame, k: int | None = None) -> DataFrame:
    """Category counts ranked by ``n`` descending, ties by category code points.

    The window is per document, so it is bounded by one document's categories;
    with ``k`` the rank filter is planned as a per-partition group limit before
    the exchange.
    """
    counts = category_counts(item_rows)
    w = Window.partitionBy("fetch_id").orderBy(F.col("n").desc(), F.col("category"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def date_bounds(item_rows: DataFrame) -> DataFrame:
    """``(fetch_id, earliest, latest)`` over dated items; undated ones are ignored."""
    return (
        item_rows.where(F.col("pub_ts").isNotNull())
        .groupBy("fetch_id")
        .agg(F.min("pub_ts").alias("earliest"), F.max("pub_ts").alias("latest"))
    )


def document_figures() -> list[Column]:
    """``n, earliest, latest, newest`` over an ``ordered_documents`` row, in-row.

    ``n`` counts every item, dated or not; ``earliest``/``latest`` span the
    dated items (NULL without one); ``newest`` is the item ranked first (the
    newest dated item, else the first undated one; NULL without items).
    Each figure reads the document's sorted item array, so there is no
    explode and no shuffle.
    """
    ts = F.transform("ordered", lambda x: x["pub_ts"])
    return [
        F.size("ordered").alias("n"),
        F.array_min(ts).alias("earliest"),
        F.array_max(ts).alias("latest"),
        F.get(F.col("ordered"), 0).alias("newest"),
    ]


def document_bounds(ordered_docs: DataFrame) -> DataFrame:
    """``(fetch_id, n, earliest, latest, newest)`` from ``ordered_documents`` rows."""
    return ordered_docs.select("fetch_id", *document_figures())


def document_rate(ordered_docs: DataFrame) -> DataFrame:
    """``publish_rate`` worked out in-row from ``ordered_documents`` rows (same columns and rows)."""
    b = document_bounds(ordered_docs).where(F.col("earliest").isNotNull())
    span = minutes_between("earliest", "latest")
    per_min, per_hour = _rate(F.col("n"), F.col("span_min"))
    return b.withColumn("span_min", span).select(
        "fetch_id", "n", "span_min", per_min.alias("per_min"), per_hour.alias("per_hour")
    )


def _rate(n, span):
    return F.try_divide(n.cast("double"), span.cast("double")), F.try_divide((n * 60).cast("double"), span.cast("double"))


def publish_rate(item_rows: DataFrame) -> DataFrame:
    """Items, span in whole minutes and items per minute and per hour.

    ``n`` counts every item, dated or not; documents without a dated item give
    no row, and a zero span gives NULL rates.
    """
    agg = item_rows.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("pub_ts").alias("earliest"), F.max("pub_ts").alias("latest")
    )
    span = minutes_between("earliest", "latest")
    per_min, per_hour = _rate(F.col("n"), F.col("span_min"))
    return (
        agg.where(F.col("earliest").isNotNull())
        .withColumn("span_min", span)
        .select("fetch_id", "n", "span_min", per_min.alias("per_min"), per_hour.alias("per_hour"))
    )


def publish_gaps(item_rows: DataFrame) -> DataFrame:
    """Whole minutes from each dated item to the next newer one; the newest to the fetch time."""
    return item_rows.where(F.col("pub_ts").isNotNull()).select(
        "fetch_id", "item_pos",
        minutes_between(F.col("pub_ts"), F.coalesce("newer_ts", "fetched_at")).alias("gap_min"),
    )


def latest_items(item_rows: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` newest items of each document (rank from the items table)."""
    return item_rows.where(F.col("rank") <= k)


def first_items(item_rows: DataFrame) -> DataFrame:
    """The first item in document order of each document, with its enclosure count."""
    return item_rows.where(F.col("item_pos") == 0).select(
        "fetch_id", "title", "pub_ts", "categories", F.size("enclosures").alias("n_enclosures")
    )


def item_digest(item_rows: DataFrame) -> DataFrame:
    """A printable three-line entry per item, newest first.

    Line one: the date in its original offset (``?`` if undated), ``, `` and
    the title; line two: ten spaces and the description; line three: the
    categories joined by ``, `` in square brackets.
    """
    date = F.coalesce(format_pub_date("pub_ts", "pub_offset_min"), F.lit("?"))
    text = F.concat(
        date, F.lit(", "), F.col("title"), F.lit("\n"),
        F.lit(" " * 10), F.col("description"), F.lit("\n"),
        F.lit("["), F.array_join("categories", ", "), F.lit("]"),
    )
    return item_rows.select("fetch_id", "rank", text.alias("text"))


def value_runs(values: Column) -> Column:
    """``array<struct<value, n>>``: each distinct element of ``values`` with its number of copies.

    The array is sorted inside the row; a run starts where an element differs
    (NULL-safe) from the one before it, and its length is the distance to the
    next start, so the work is one sort and two linear passes.
    """
    def runs(v: Column) -> Column:
        starts = F.filter(
            F.transform(v, lambda x, i: i),
            lambda i: F.when(i == 0, F.lit(True)).otherwise(~v[i].eqNullSafe(v[i - 1])),
        )
        return bind(starts, lambda st: F.transform(
            st,
            lambda s, j: F.struct(
                v[s].alias("value"), (F.coalesce(F.get(st, j + 1), F.size(v)) - s).cast("bigint").alias("n")
            ),
        ))

    # the sorted array and the run starts are each bound once (see ``bind``)
    return bind(F.sort_array(values), runs)


def _all_categories(items_col: str) -> Column:
    return F.flatten(F.transform(items_col, lambda x: F.coalesce(x["categories"], F.array().cast("array<string>"))))


def category_counts_in_row(docs: DataFrame, items_col: str = "items") -> DataFrame:
    """``category_counts`` from document rows with a raw ``items`` array, counted in-row (no shuffle)."""
    runs = docs.select("fetch_id", F.explode(value_runs(_all_categories(items_col))).alias("r"))
    return runs.select("fetch_id", F.col("r.value").alias("category"), F.col("r.n").alias("n"))


def top_categories_in_row(docs: DataFrame, items_col: str = "items") -> DataFrame:
    """``top_categories`` from document rows, ranked in-row: n descending, ties by category."""
    by_use = F.sort_array(
        F.transform(value_runs(_all_categories(items_col)), lambda r: F.struct((-r["n"]).alias("neg_n"), r["value"].alias("category")))
    )
    ranked = docs.select("fetch_id", F.posexplode(by_use).alias("pos", "r"))
    return ranked.select(
        "fetch_id", F.col("r.category").alias("category"), (-F.col("r.neg_n")).alias("n"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def category_list_counts_in_row(docs: DataFrame, items_col: str = "items") -> DataFrame:
    """``category_list_counts`` from document rows, counted in-row (no shuffle)."""
    lists = F.transform(items_col, lambda x: x["categories"])
    runs = docs.select("fetch_id", F.explode(value_runs(lists)).alias("r"))
    return runs.select("fetch_id", F.col("r.value").alias("categories"), F.col("r.n").alias("n"))


def top_category_in_row(items_col: str = "items") -> Column:
    """The most used category of a document's raw items array, ties to the smallest; NULL if none.

    The document's categories are sorted inside its row and folded once,
    counting runs of equal values, so no shuffle is needed.
    """
    cats = F.array_sort(F.flatten(F.transform(items_col, lambda x: x["categories"])))
    start = F.struct(
        F.lit(None).cast("string").alias("best"), F.lit(0).alias("best_n"),
        F.lit(None).cast("string").alias("cur"), F.lit(0).alias("cur_n"),
    )

    def step(acc, c):
        cur_n = F.when(acc["cur"] == c, acc["cur_n"] + 1).otherwise(F.lit(1))
        better = cur_n > acc["best_n"]
        return F.struct(
            F.when(better, c).otherwise(acc["best"]).alias("best"),
            F.when(better, cur_n).otherwise(acc["best_n"]).alias("best_n"),
            c.alias("cur"),
            cur_n.alias("cur_n"),
        )

    return F.aggregate(cats, start, step, lambda acc: acc["best"])
