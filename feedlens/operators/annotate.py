"""Text annotation: sentences, tokens, lexicon sentiment, tags, entities, quotes.

Splitting is done inside each document's row with built-in regex functions, so
sentences and tokens never cause a shuffle.  Lookups (lexicon, tag dictionary,
gazetteer) are joined with a broadcast whose size is checked first.  Results
are rule-based stand-ins for pretrained annotators: the same kind of output,
from tables the caller supplies.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import quotes, sentences, tokens
from feedlens.operators.lookup import bounded, is_small

VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE = (
    "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE",
)


#: Words of a lexicon that is looked up within each text's row.
LEXICON_WORDS = 5_000

#: Words of known names that texts are searched for before they are split.
SOUGHT_WORDS = 64


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(score: Column | str) -> Column:
    """Five classes from an integer score: <= -2, -1, 0, 1, >= 2."""
    s = _col(score)
    return (
        F.when(s <= -2, VERY_NEGATIVE).when(s == -1, NEGATIVE).when(s == 0, NEUTRAL)
        .when(s == 1, POSITIVE).otherwise(VERY_POSITIVE)
    )


def split_sentences(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """``(keys, sent_pos, sentence)``: the ordered sentences of each text."""
    return df.select(*keys, F.posexplode(sentences(col)).alias("sent_pos", "sentence"))


def _sentence_tokens(col: str) -> Column:
    """``array<struct<sent_pos, token>>`` of a text, in document order."""
    return F.flatten(
        F.transform(
            sentences(col),
            lambda s, i: F.transform(tokens(s), lambda t: F.struct(i.alias("sent_pos"), t.alias("token"))),
        )
    )


def tokenize(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """``(keys, sent_pos, token_pos, token)``; token_pos counts across the whole text."""
    return df.select(*keys, F.posexplode(_sentence_tokens(col)).alias("token_pos", "t")).select(
        *keys, F.col("t.sent_pos").alias("sent_pos"), "token_pos", F.col("t.token").alias("token")
    )


def token_at(df: DataFrame, keys: list[str], col: str, index: int) -> DataFrame:
    """``(keys, token)``: the token at ``index`` (from 0), NULL when the text is shorter."""
    return df.select(*keys, F.get(_sentence_tokens(col), index)["token"].alias("token"))


def scored_sentences(df: DataFrame, keys: list[str], col: str, lexicon: DataFrame) -> DataFrame:
    """`sentence_sentiment`, where a text without sentences keeps one row with a NULL ``sent_pos``.

    Each text is read and split once. With a lexicon of a usual size, all is worked
    out within the text's row. With a larger one, a sentence travels on its first token, and
    other tokens outside the lexicon are dropped before the one aggregate.
    """
    known = lexicon.where("word is not null").groupBy("word").agg(F.sum("weight").cast("bigint").alias("weight"))
    weights = dict(map(tuple, known.limit(LEXICON_WORDS + 1).collect()))
    if len(weights) <= LEXICON_WORDS:
        words, values = F.lit(list(weights)), F.lit([weights[word] or 0 for word in weights])
        value = lambda word: F.get(values, (F.array_position(words, word) - 1).cast("int"))

        def scored(sentence: Column) -> Column:
            found = F.filter(F.transform(tokens(sentence), F.lower), lambda word: word.isin(*weights))
            total = F.aggregate(found, F.lit(0).cast("bigint"), lambda total, word: total + value(word)) if weights else F.lit(0).cast("bigint")
            return F.struct(sentence.alias("sentence"), total.alias("score"))

        rows = df.select(*keys, F.posexplode_outer(F.transform(sentences(col), scored)).alias("sent_pos", "_s"))
        rows = rows.select(*keys, "sent_pos", "_s.sentence", F.coalesce("_s.score", F.lit(0).cast("bigint")).alias("score"))
        return rows.withColumn("label", sentiment_label("score"))
    texts = df.select(*keys, col, F.monotonically_increasing_id().alias("_text_row"))
    sents = texts.select(*keys, "_text_row", F.posexplode_outer(sentences(col)).alias("sent_pos", "_sentence"))
    words = sents.select(*keys, "_text_row", "sent_pos", "_sentence", F.posexplode_outer(tokens("_sentence")).alias("_i", "_token"))
    first = F.coalesce("_i", F.lit(0)) == 0
    words = words.select(
        *keys, "_text_row", "sent_pos", first.alias("_first"),
        F.when(first, F.col("_sentence")).alias("_sentence"), F.lower("_token").alias("_word"),
    )
    lex = lexicon.select(F.col("word").alias("_word"), F.col("weight").cast("bigint").alias("_weight"))
    scored = (
        words.join(bounded(lex), "_word", "left")
        .where(F.col("_first") | F.col("_weight").isNotNull())
        .groupBy(*keys, "_text_row", "sent_pos")
        .agg(F.max("_sentence").alias("sentence"), F.coalesce(F.sum("_weight"), F.lit(0)).cast("bigint").alias("score"))
    )
    return scored.drop("_text_row").withColumn("label", sentiment_label("score"))


def sentence_sentiment(df: DataFrame, keys: list[str], col: str, lexicon: DataFrame) -> DataFrame:
    """``(keys, sent_pos, sentence, score, label)`` against a word-weight lexicon.

    Tokens are lower-cased and matched exactly; every occurrence counts and a
    sentence without lexicon words scores 0.
    """
    return scored_sentences(df, keys, col, lexicon).where(F.col("sent_pos").isNotNull())


def labels_in_order(condition: Column | None = None) -> Column:
    """Aggregate of `scored_sentences` rows that meet ``condition``: their labels in order, ``[]`` without sentences."""
    of_text = F.col("sent_pos").isNotNull() if condition is None else F.col("sent_pos").isNotNull() & condition
    pairs = F.sort_array(F.collect_list(F.when(of_text, F.struct("sent_pos", "label"))))
    return F.transform(pairs, lambda x: x["label"])


def labels_per_text(df: DataFrame, keys: list[str], col: str, lexicon: DataFrame) -> DataFrame:
    """``(keys, labels)``: sentence labels of each text in order; ``[]`` without sentences."""
    return scored_sentences(df, keys, col, lexicon).groupBy(*keys).agg(labels_in_order().alias("labels"))


def tag_tokens(token_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``pos`` and ``lemma`` from a dictionary keyed by lower-case word.

    A token with no entry gets a NULL ``pos`` and itself as ``lemma``.
    """
    d = dictionary.select(F.col("word").alias("_w"), F.col("pos"), F.col("lemma").alias("_lemma"))
    keyed = token_rows.withColumn("_w", F.lower("token"))
    return (
        keyed.join(bounded(d), "_w", "left")
        .withColumn("lemma", F.coalesce("_lemma", "token"))
        .drop("_w", "_lemma")
    )


def _sought_phrases(texts: DataFrame, col: str, gazetteer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pt, named)``, the gazetteer's phrases by their tokens, and the texts that may hold one."""
    by_tokens = gazetteer.select("phrase", "entity", tokens("phrase").alias("pt")).where(F.size("pt") > 0).groupBy("pt")
    phrases = by_tokens.agg(F.array_sort(F.collect_set(F.struct("phrase", "entity"))).alias("named"))
    longest = F.array_max(F.transform("pt", lambda t: F.struct(F.length(t), t.alias("token"))))["token"]
    known = [row[0] for row in phrases.select(longest).distinct().limit(SOUGHT_WORDS + 1).collect()]
    if len(known) <= SOUGHT_WORDS:  # most texts name nothing: they are not split at all
        texts = texts.where(functools.reduce(operator.or_, (F.col(col).contains(word) for word in known), F.lit(False)))
    return phrases, texts


def _longest_by_token(matches: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, sent_pos, token_pos, named)`` for every token in ``matches`` (``keys, sent_pos, start, len, named``)."""
    covered = matches.select("*", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("len") - 1)).alias("token_pos"))
    return covered.groupBy(*keys, "sent_pos", "token_pos").agg(F.min_by("named", F.struct(-F.col("len"), "start")).alias("named"))


def _covering_phrases(phrases: DataFrame, texts: DataFrame, keys: list[str], col: str) -> DataFrame:
    """``(keys, sent_pos, token_pos, named)`` for every token that a gazetteer phrase covers.

    ``named`` has the ``phrase`` and ``entity`` of the longest covering phrase, the leftmost
    of equally long ones, and of all phrases with the same tokens.
    """
    phrase_tokens = bounded(phrases.select("named", F.size("pt").alias("len"), F.posexplode("pt").alias("j", "token")))
    proposals = tokenize(texts, keys, col).join(phrase_tokens, "token").select(
        *keys, "sent_pos", (F.col("token_pos") - F.col("j")).alias("start"), "len", "named", "j"
    )
    matches = proposals.groupBy(*keys, "sent_pos", "start", "named", "len").agg(F.count_distinct("j").alias("hits")).where("hits = len")
    return _longest_by_token(matches, keys)


def mentions(df: DataFrame, keys: list[str], col: str, gazetteer: DataFrame) -> DataFrame:
    """``(keys, sent_pos, phrase, entity)``: the gazetteer phrases that each sentence mentions, each once.

    A phrase is mentioned where a token gets its entity from it, so a name within a
    longer known name is not. ``keys`` must tell the texts apart.

    With a gazetteer that can be broadcast, a phrase is compared with its sentence where its
    first token is found, and only whole matches are shuffled.
    """
    phrases, texts = _sought_phrases(df, col, gazetteer)
    if is_small(phrases):
        split = texts.select(*keys, F.posexplode(F.transform(sentences(col), tokens)).alias("sent_pos", "_tokens"))
        starts = split.select(*keys, "sent_pos", "_tokens", F.posexplode("_tokens").alias("start", "_first"))
        found = starts.join(F.broadcast(phrases.withColumn("_first", F.get("pt", 0))), "_first")
        found = found.where(F.slice("_tokens", F.col("start") + 1, F.size("pt")) == F.col("pt"))
        matches = found.select(*keys, "sent_pos", "start", F.size("pt").alias("len"), "named")
        covered = _longest_by_token(matches, keys)
    else:
        covered = _covering_phrases(phrases, texts, keys, col)
    return covered.select(*keys, "sent_pos", "named").distinct().select(*keys, "sent_pos", F.inline("named"))


def tag_entities(df: DataFrame, keys: list[str], col: str, gazetteer: DataFrame) -> DataFrame:
    """``tokenize`` output with ``entity``: that of the longest gazetteer phrase covering each token.

    A phrase matches where its tokens equal consecutive tokens of one sentence
    (case-sensitive).  Ties between equally long phrases go to the leftmost
    start; uncovered tokens get ``O``.

    Each token is joined (broadcast, size-checked) to the phrase tokens it
    equals, which proposes a phrase start at ``token_pos - j`` for the phrase's
    ``j``-th token.  A start whose sentence supplies all ``len`` tokens is a
    match.  Only tokens that occur in some phrase leave the map side.  The
    matches of a text are gathered in one row and joined to the text before its
    tokens are expanded, so tokens themselves are never shuffled.
    """
    # texts that share their keys are told apart by a hash
    texts = df.select(*keys, col, F.xxhash64(col).alias("_text"))
    keys_of_text = [*keys, "_text"]
    best = _covering_phrases(*_sought_phrases(texts, col, gazetteer), keys_of_text, col).select(*keys_of_text, "token_pos", F.col("named")[0]["entity"].alias("entity"))
    found = best.groupBy(*keys_of_text).agg(F.sort_array(F.collect_list(F.struct("token_pos", "entity"))).alias("_found"))

    def up_to(match: Column, i: Column) -> Column:
        """The entities from the token after the previous match to this one."""
        before = F.when(i > 0, F.get("_found", i - 1)["token_pos"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit("O"), match["token_pos"] - before - 1), F.array(match["entity"]))

    entities = F.coalesce(F.flatten(F.transform("_found", up_to)), F.array().cast("array<string>"))
    tagged = F.zip_with(
        _sentence_tokens(col), entities, lambda t, e: F.struct(t.alias("t"), F.coalesce(e, F.lit("O")).alias("entity"))
    )
    return (
        texts.join(found, keys_of_text, "left")
        .select(*keys, F.posexplode(tagged).alias("token_pos", "_tagged"))
        .select(*keys, "_tagged.t.sent_pos", "token_pos", "_tagged.t.token", "_tagged.entity")
    )


def extract_quotes(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """``(keys, quote_pos, quote)``: text between paired straight double quotes."""
    return df.select(*keys, F.posexplode(quotes(col)).alias("quote_pos", "quote"))
