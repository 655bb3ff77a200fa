"""Links from texts to the pages whose titles they mention, for very many titles.

The first two words of a title lead to it: texts are first searched for such pairs,
which also tell how long the titles are that may follow. Only those stretches of a
text are then compared with whole titles, so neither common words nor titles that
begin alike multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import sentences, tokens
from feedlens.operators.lookup import is_small
from feedlens.session import write_once


def _tokens_by_sentence(text: Column | str) -> Column:
    return F.transform(sentences(text), lambda sentence: F.transform(tokens(sentence), F.lower))


def linkable_pages(pages: DataFrame) -> DataFrame:
    """``phrase, title, views``: the lower-case tokens of each page title (``title, views``) of two or more words.

    Underscores are spaces. Of titles with the same tokens the most viewed stands for all.
    """
    phrase = F.flatten(_tokens_by_sentence(F.replace("title", F.lit("_"), F.lit(" "))))
    words = F.filter("phrase", lambda token: token.rlike("[\\p{L}\\p{N}]"))
    named = pages.select(phrase.alias("phrase"), "title", "views").where(F.size(words) >= 2)
    best = named.groupBy("phrase").agg(F.min_by(F.struct("title", "views"), F.struct(-F.col("views"), "title")).alias("page"))
    return best.select("phrase", "page.*")


def page_links(texts: DataFrame, keys: list[str], col: str, pages: DataFrame) -> DataFrame:
    """``(keys, title, views)``: the pages that the texts of each key mention, each once.

    A page is mentioned where all tokens of its title stand side by side in one sentence,
    in any case. Where mentions overlap, a token counts for the longest, then
    for the leftmost; a page without a token of its own is not mentioned.
    """
    pages = write_once(linkable_pages(pages), "linkable-pages")
    pair = lambda first, second: F.xxhash64(first, second)
    openings = pages.groupBy(pair(F.get("phrase", 0), F.get("phrase", 1)).alias("pair")).agg(F.collect_set(F.size("phrase")).alias("sizes"))
    split = texts.select(*keys, F.explode(_tokens_by_sentence(col)).alias("tokens")).where("size(tokens) > 1")
    pairs = F.transform(F.slice("tokens", 1, F.size("tokens") - 1), lambda token, i: pair(token, F.get("tokens", i + 1)))
    if is_small(openings):  # sentences are searched where they are
        # equal sentences of one key mention the same pages, so a hash is enough to tell its sentences apart
        split = split.select(*keys, F.xxhash64("tokens").alias("sentence"), "tokens", F.posexplode(pairs).alias("start", "pair"))
        begun = split.join(F.broadcast(openings), "pair").withColumn("starts", F.array(F.struct("start", "sizes")))
    else:  # only pairs travel to the openings, and what they find back to the sentences
        split = write_once(split.withColumn("sentence", F.monotonically_increasing_id()), "sentences-to-link")
        starts = split.select("sentence", F.posexplode(pairs).alias("start", "pair")).join(openings, "pair")
        begun = split.join(starts.groupBy("sentence").agg(F.collect_list(F.struct("start", "sizes")).alias("starts")), "sentence")
    phrase = lambda start, size: F.array_join(F.slice("tokens", start + 1, size), " ").alias("phrase")  # no token has a space

    def stretches(s: Column) -> Column:
        fitting = F.filter(s["sizes"], lambda size: s["start"] + size <= F.size("tokens"))
        return F.transform(fitting, lambda size: F.struct(s["start"].alias("start"), size.alias("size"), phrase(s["start"], size)))

    found = begun.select(*keys, "sentence", F.inline(F.flatten(F.transform("starts", stretches))))
    titles = pages.select(F.array_join("phrase", " ").alias("phrase"), "title", "views")
    if is_small(titles):
        found = found.join(F.broadcast(titles), "phrase")
    else:  # mentions in one sentence meet before they are listed by token
        found = found.join(titles, "phrase").drop("phrase").repartition(*keys, "sentence")
    token = F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("token")
    page = F.struct((-F.col("size")).alias("order"), "start", "title", "views").alias("page")
    owned = found.select(*keys, "sentence", token, page).groupBy(*keys, "sentence", "token").agg(F.min("page").alias("page"))
    return owned.select(*keys, "page.title", "page.views").distinct()
