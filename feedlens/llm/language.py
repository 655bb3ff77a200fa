"""Languages of web pages from several kinds of evidence.

The likelihood of a page's visible text is fused by Bayes' rule with the language
that its markup declares, the suffix of its address, and what is known of its
host. All three are learned from the pages themselves by grouped counts of what
the text alone says. A host's prior leans on that of all hosts with its suffix,
and this one on that of all pages, the more the fewer pages it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import bare_words, slices, split_words
from feedlens.session import write_once

#: Labelled texts per language that the letter model is learned from, at most.
SAMPLE_TEXTS = 1_000

#: Buckets of letter triples.
TRIPLES = 1 << 16

#: Triples of a text that count as independent evidence, at most.
INDEPENDENT = 40

#: Pages that the wider group weighs in a prior.
SMOOTHING = 5.0


def _triples(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(word, bucket)`` for all letter triples of the words, their ends included."""
    joined = "\0".join(["", *pc.replace_substring(words, "\0", " ").to_pylist(), ""])
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    buckets = (letters[:-2] * np.uint64(1_000_003) + letters[1:-1] * np.uint64(8_191) + letters[2:] * np.uint64(131)) % np.uint64(TRIPLES)
    held = letters[1:-1] != 0
    return np.cumsum(~held)[held], buckets[held].astype(np.int64)


def learn_letters(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each letter triple in them, from ``text, lang``."""
    usable = labelled.where("lang is not null and text is not null").select(F.lower("lang").alias("lang"), F.col("text").cast("string"))
    languages = sorted(row["lang"] for row in usable.select("lang").distinct().collect())  # as many as there are languages
    if not languages:
        return [], np.zeros((TRIPLES, 0))
    # the texts with the smallest hashes; only hashes are ranked, and only chosen texts leave the task that read them
    usable = usable.withColumn("hash", F.xxhash64("text"))
    ranked = usable.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    last = ranked.where(F.col("rank") <= SAMPLE_TEXTS).groupBy("lang").agg(F.max("hash").alias("last"))
    chosen = usable.join(F.broadcast(last), "lang").where("hash <= last")  # one row per language
    chosen = chosen.groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), TRIPLES))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            bounds, codes, vocabulary = split_words(batch["text"])
            word, bucket = _triples(bare_words(vocabulary))
            owner = np.repeat([languages.index(x) for x in batch["lang"].to_pylist()], np.diff(bounds))
            for language in range(len(languages)):
                uses = np.bincount(codes[owner == language], minlength=len(vocabulary))
                counts[language] += np.bincount(bucket, uses[word], minlength=TRIPLES)
        language, bucket = np.nonzero(counts)
        yield pa.record_batch([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], ["language", "bucket", "n"])

    rows = chosen.mapInArrow(count, "language long, bucket long, n double").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = rows.toPandas()  # at most TRIPLES rows per language
    counts = np.full((TRIPLES, len(languages)), 0.1)
    counts[table["bucket"].to_numpy(int), table["language"].to_numpy(int)] += table["n"].to_numpy(float)
    return languages, np.log(counts / counts.sum(axis=0))


def visible_text(html: Column) -> Column:
    """Markup, scripts and styles removed; character references become spaces."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&#?\w{1,12};", " ")


def read_pages(pages: DataFrame) -> DataFrame:
    """``page_id, text, declared, suffix, host`` of ``pages`` (``page_id, url, html``); absent parts are empty."""
    html, url = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("html", "url"))
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*)", 1))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    return pages.select(
        F.col("page_id").cast("long"), visible_text(html).alias("text"), declared.alias("declared"),
        F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"), host.alias("host"),
    )


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every page: ``page_id, language, probability, text_language, declared, host``.

    Learns the letter model from ``labelled`` (``text, lang``). A page without
    text gets its language from the other evidence. Without labelled texts the
    language is null.
    """
    languages, weights = learn_letters(labelled)
    pages = read_pages(pages)
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", nothing.alias("language"), F.lit(0.0).alias("probability"), nothing.alias("text_language"), "declared", "host")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            bounds, codes, vocabulary = split_words(batch["text"])
            word, bucket = _triples(bare_words(vocabulary))
            n = np.bincount(word, minlength=len(vocabulary))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            sums = [np.bincount(word, weights[bucket, k], minlength=len(vocabulary)) for k in range(len(languages))]
            logs = np.column_stack([np.bincount(owner, s[codes], minlength=batch.num_rows) for s in sums])
            total = np.bincount(owner, n[codes], minlength=batch.num_rows)
            logs *= (np.minimum(total, INDEPENDENT) / np.maximum(total, 1))[:, None]
            logs -= logs.max(axis=1, keepdims=True)
            best = [languages[k] if t else None for k, t in zip(logs.argmax(axis=1), total, strict=True)]
            columns = [batch[name] for name in ("page_id", "declared", "suffix", "host")]
            arrays = [pa.array(logs.tolist(), pa.list_(pa.float64())), pa.array(best, pa.string())]
            yield pa.record_batch([*columns, *arrays], ["page_id", "declared", "suffix", "host", "logs", "text_language"])

    schema = "page_id long, declared string, suffix string, host string, logs array<double>, text_language string"
    weighed = write_once(pages.mapInArrow(weigh, schema), "languages")

    counts = lambda: F.array(*(F.count_if(F.col("text_language") == name).cast("double") for name in languages))
    total = lambda n: F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
    smoothed = lambda n, wider: F.zip_with(n, wider, lambda a, b: (a + b * SMOOTHING) / (total(n) + SMOOTHING))
    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    everywhere = weighed.agg(counts().alias("n")).select(smoothed(F.col("n"), even).alias("of_all"))
    suffixes = weighed.groupBy("suffix").agg(counts().alias("n")).join(F.broadcast(everywhere))  # one row
    suffixes = suffixes.select("suffix", smoothed(F.col("n"), F.col("of_all")).alias("of_suffix"))
    hosts = weighed.groupBy("host", "suffix").agg(counts().alias("n")).join(suffixes, "suffix")
    hosts = hosts.select("host", smoothed(F.col("n"), F.col("of_suffix")).alias("of_host"))
    # how often texts of each language declare what the page declares
    stated = weighed.groupBy("declared").agg(counts().alias("n")).join(F.broadcast(weighed.agg(counts().alias("all"))))  # one row
    stated = stated.select("declared", F.zip_with("n", "all", lambda a, b: (a + 0.5) / (b + 1)).alias("of_declared"))

    fused = weighed.join(hosts, "host").join(stated, "declared")
    logs = F.zip_with("logs", F.zip_with("of_host", "of_declared", lambda a, b: F.log(a) + F.log(b)), lambda a, b: a + b)
    ranked = fused.withColumn("_logs", logs).withColumn("_top", F.array_max("_logs"))
    sure = 1 / total(F.transform("_logs", lambda x: F.exp(x - F.col("_top"))))
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("_logs", F.col("_top")).cast("int"))
    return ranked.select("page_id", language.alias("language"), sure.alias("probability"), "text_language", "declared", "host")
