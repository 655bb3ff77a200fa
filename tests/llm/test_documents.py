"""Document operators against plain restatements, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.llm import decontamination, near_duplicates, packing, secrets, substring_dedup, token_counts, toxicity
from feedlens.llm.tokens import load_encoding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def _texts(seed: int, n: int) -> list[str | None]:
    """Texts that share passages, with copies, near copies, empty, null and long ones."""
    rng = random.Random(seed)
    words = [a + b for a in "bdklmnprst" for b in ("a", "ei", "o", "un")]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 30))) for _ in range(8)]
    texts: list[str | None] = [None, "", "  ", "One", "one", "a b", "A  b", " ".join(["ha"] * 60), "é ü ß\x1cx\n\ty"]
    while len(texts) < n:
        text = " ".join(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 9)))
        texts += [text, text.replace(rng.choice(words), "Zo", 2), text][: rng.randint(1, 3)]
    return texts[:n]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    texts = _texts(1, 120)
    return [*enumerate(texts), (5, texts[5]), (40, texts[40]), (41, texts[90]), (None, texts[50]), (None, None)]


def test_near_duplicates_equal_all_pairs(spark, rows):
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({*zip(words, words[1:], strict=False)} if len(words) > 1 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group, strict=True):
        least[g] = doc if least.get(g) is None else least[g] if doc is None else min(doc, least[g])
    want = sorted(str((doc, len(s), least[g])) for (doc, _), s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), words=2)
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found.collect()) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.collect())


def test_a_link_that_no_hub_shows_is_found(spark, monkeypatch):
    """A chain: neighbours are similar enough, its ends are not."""
    words = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(30)]
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, SCHEMA), words=1)
    assert {r.component_id for r in found.collect()} == {0}


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (2, text + " end", "z"), (7, None, "n"), (8, "other", "o")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(docs, SCHEMA + ", kept string"))
    assert sorted((r.doc_id, r.kept) for r in kept.collect()) == [(1, "y"), (7, "n"), (8, "o")]


def test_repeated_passages_equal_brute_force(spark, rows):
    words = [WORD.findall(text or "") for _, text in rows]
    first: dict[tuple, int] = {}
    for (doc, _), own in zip(rows, words, strict=True):
        for k in range(len(own) - 12):
            if doc is not None:
                first[tuple(own[k : k + 13])] = min(doc, first.get(tuple(own[k : k + 13]), doc))
    want = []
    for (doc, _), own in zip(rows, words, strict=True):
        gone = {i for k in range(len(own) - 12) for i in range(k, k + 13) if doc is not None and first[tuple(own[k : k + 13])] < doc}
        want.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    found = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_copies_of_one_text_are_spread(spark, monkeypatch):
    """Whole copies, and texts that share only their beginning."""
    monkeypatch.setattr(substring_dedup, "REMOVED_BYTES", 2_000)
    monkeypatch.setattr(substring_dedup, "COMPARED_BYTES", 2_000)
    opening = " ".join(f"w{i}" for i in range(30))
    docs = [(i, opening) for i in range(200)] + [(i, f"{opening} x{i}") for i in range(200, 300)] + [(None, opening)] * 9
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = substring_dedup.drop_repeated_passages(spark.createDataFrame(docs, SCHEMA))
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id, r.n_removed) for r in rows if r.doc_id is not None) == [(i, 30 if i else 0) for i in range(300)]
    assert [r.n_removed for r in rows if r.doc_id is None] == [0] * 9
    assert max(Counter(r.task for r in rows if r.doc_id is not None and r.doc_id < 200).values()) < 100


def test_packing_places_every_token_once(spark, rows):
    encoding = load_encoding()
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=64).toPandas()
    sizes = Counter(len(encoding.encode(text or "", allowed_special="all")) + 1 for _, text in rows)
    assert packed["length"].sum() == sum(size * n for size, n in sizes.items()) and packed["length"].between(1, 64).all()
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = (ordered["offset"] + ordered["length"]).groupby(ordered["sequence_id"]).shift(fill_value=0)
    assert (ordered["offset"] == ends).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 64 * 1.05 + 1


def _fewest(sizes: list[int], capacity: int) -> int:
    best = [len(sizes)]

    def place(i: int, rooms: list[int]) -> None:
        if len(rooms) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[i]}:
            at = rooms.index(room)
            place(i + 1, [*rooms[:at], room - sizes[i], *rooms[at + 1 :]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    sizes.sort(reverse=True)
    place(0, [])
    return best[0]


def test_dominance_never_costs_a_sequence():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.choice([10, 13, 20])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 8))]
        fixed, rest = packing.reduce_counts([sizes.count(s) for s in range(capacity + 1)])
        left = [s for s in range(capacity + 1) for _ in range(rest[s])]
        assert sum(times for times, _ in fixed) + _fewest(left, capacity) == _fewest(sizes, capacity)


def test_edited_counts_equal_full_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 8)
    encoding, rng = load_encoding(), random.Random(1)
    count = lambda text: len(encoding.encode(text, allowed_special="all"))
    for _ in range(500):
        text = "".join(rng.choice(["ab", "c", " ", " ", "  ", "\n", "it's", "9", "é", "."]) for _ in range(rng.randint(0, 40)))
        leaves = token_counts.cut_leaves(text)
        tree = token_counts.CountTree(*(token_counts.np.array([f(leaf) for leaf in leaves]) for f in (len, count)))
        at = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 4) // 2 * 2))
        edits = [(at[i], at[i + 1], rng.choice(["", " ", "xx", "a b", " q", "z  "])) for i in range(0, len(at), 2)]
        token_counts.apply_edits(leaves, tree, edits, count)
        edited, cut = "", 0
        for start, end, new in edits:
            edited, cut = edited + text[cut:start] + new, end
        assert "".join(leaves) == edited + text[cut:] and tree.tokens == count("".join(leaves))


def test_edits_go_on_from_stored_leaves(spark):
    encoding = load_encoding()
    texts = [None, "", "one two  three", "word " * 3000, "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    first = "transform(sequence(0, least(length(text), 900) div 100), i -> named_struct('start', i * 100, 'end', least(length(text), i * 100 + 3), 'text', ' new'))"
    edited = docs.selectExpr("*", f"{first} as edits")
    for _ in range(2):
        edited = token_counts.edited_token_counts(edited if "leaves" in edited.columns else token_counts.count_leaves(edited))
        rows = edited.collect()
        assert all(r.n_tokens_edited == len(encoding.encode(r.text or "")) == sum(x.tokens for x in r.leaves) for r in rows)
        assert all(r.n_chars_encoded < 8000 for r in rows)
        edited = edited.selectExpr("doc_id", "text", "leaves", f"{first} as edits")


def test_many_edits_of_one_text_take_time_in_proportion():
    words = "word " * 200_000
    count = lambda text: len(text) // 5
    seconds = []
    for n in (10_000, 40_000):
        text = words[: n * 20]
        leaves = token_counts.cut_leaves(text)
        tree = token_counts.CountTree(*[token_counts.np.array([len(leaf) for leaf in leaves])] * 2)
        begun = time.monotonic()
        token_counts.apply_edits(leaves, tree, [(20 * i + 1, 20 * i + 4, "x") for i in range(n)], count)
        seconds.append(time.monotonic() - begun)
        assert len("".join(leaves)) == len(text) - 2 * n
    assert seconds[1] < 12 * seconds[0] + 0.5


def test_secrets_follow_names_and_constants():
    """All credentials here are made up for the test."""
    text = 'part = "q8Zt5Lw0"\nfull_key = part + \'Nn3vB7xY\'\ncfg["db-pwd"]: "s9dK3jLq1"\nuser = "abcdefgh1"\nThe key: understanding\n'
    found = secrets.secret_spans(text)
    assert [text[s.start : s.end] for s in found] == ["q8Zt5Lw0", "Nn3vB7xY", "s9dK3jLq1"]
    assert {s.kind for s in found} == {"literal"}
    assert "Zt5" not in secrets.redact(text) and 'user = "abcdefgh1"' in secrets.redact(text)


def test_secrets_are_found_behind_types_and_in_markup():
    """All credentials here are made up for the test."""
    lines = [
        'password: str = "q8Zt5Lw0"', "const dbPassword: string = 'Nn3vB7xY';", 'let api_secret: &\'static str = "s9dK3jLq1";',
        'token: Optional[str] = "t7Gh2kPz9"', 'passphrase="""w4Rt6yUi8"""', '<add key="db-password" value="k2Lm4nBv6"/>',
    ]
    text = "\n".join(lines)
    found = {text[s.start : s.end] for s in secrets.secret_spans(text)}
    for value in ("q8Zt5Lw0", "Nn3vB7xY", "s9dK3jLq1", "t7Gh2kPz9", "w4Rt6yUi8", "k2Lm4nBv6"):
        assert any(value in span for span in found), value


def test_constants_that_join_themselves_cost_little():
    """Made-up text whose constant would double in length on each line, and long chains of references."""
    begun = time.monotonic()
    doubled = 'a = "q8Zt5Lw0"\n' + "a = a + a\n" * 20_000 + "password = a\n"
    assert [doubled[s.start : s.end] for s in secrets.secret_spans(doubled)] == ["q8Zt5Lw0"]
    grown = 'token = "q8Zt5Lw0"\n' + "".join(f"token = token + '{i:x}Zk'\n" for i in range(20_000))
    assert len(secrets.secret_spans(grown)) == 20_001
    assert time.monotonic() - begun < 20


def test_fixed_secret_patterns_are_leftmost():
    """All credentials here are made up for the test."""
    spans = lambda text: [tuple(s) for s in secrets.secret_spans(text)]
    assert spans("token: secret: abcdefghij") == []
    assert spans("é PassWord='abc12345' ") == [("assign", 2, 20)]
    assert spans("AKIA" + "B" * 11) == [] and spans("xAKIA" + "B" * 12) == [("access", 1, 17)]
    assert spans("token=" + "a1" * 16) == [("assign", 0, 38), ("hex", 6, 38)]


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    sentence = lambda: " ".join(word() for _ in range(12)) + "."
    items = [(i, f"{sentence()} {sentence()}") for i in range(40)] + [(40, None), (41, "...")]
    clean = lambda n: " ".join(sentence() for _ in range(n))
    docs = [(i, f"{clean(i % 30)} {items[i][1].upper()} {clean(3)}") for i in range(40)] + [(i, clean(20)) for i in range(40, 60)]
    docs += [(60, None), (61, "")]
    frame = spark.createDataFrame(docs, SCHEMA)
    found = decontamination.find_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == {(i, i) for i in range(40)}
    none = decontamination.find_leaks(frame, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("size(leaks) = 0").count() == len(docs)


def test_a_question_without_its_long_answer_is_a_leak(spark):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    parts = [(words(8) + "?", words(30) + ".") for _ in range(40)]
    items = spark.createDataFrame([(i, " ".join(part)) for i, part in enumerate(parts)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{words(50)} {question} {words(9)}") for i, (question, _) in enumerate(parts)], SCHEMA)
    found = decontamination.find_leaks(docs, items).collect()
    assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in found] == [(i, [i]) for i in range(40)]


def test_one_item_is_searched_among_unrelated_texts(spark):
    docs = spark.createDataFrame([(0, "nothing of it here"), (1, "so which river is the longest? the nile.")], SCHEMA)
    items = spark.createDataFrame([(7, "Which river is the longest? The Nile.")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {0: [], 1: [7]}


def test_short_and_half_known_items_mark_no_clean_text(spark):
    """Half of a lone sentence, common words and the words of a short question are no leak."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    lone = [" ".join(word() for _ in range(12)) for _ in range(40)]
    items = [*enumerate(f"{text}." for text in lone), (50, "Yes."), (51, "Who won? France."), (52, "Not sure")]
    filler = lambda: " ".join(word() for _ in range(20))
    clean = [f"{filler()} {' '.join(text.split()[2:9])} {filler()}" for text in lone]
    clean += ["oh yes of course", "nobody knows who won the long match in the rain", "i am not sure of it", "who won it, france or spain"]
    leaked = [(f"{filler()} {text} {filler()}", i) for i, text in enumerate(lone)]
    leaked += [("yes", 50), ("who won? france!", 51), (f"{filler()} who won france", 51), ("not sure...", 52)]
    docs = [*enumerate(clean), *((100 + i, text) for i, (text, _) in enumerate(leaked))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    marked = {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks}
    assert marked == {(100 + i, item) for i, (_, item) in enumerate(leaked)}


def test_toxicity_learns_terms_and_reads_context(spark):
    """Invented insults stand for real ones."""
    rng = random.Random(5)
    plain = lambda: [rng.choice(["stone", "river", "cloud", "meadow", "lantern"]) + rng.choice(["", "s", "y"]) for _ in range(30)]
    docs, labels = [], []
    for i in range(200):
        words = plain() + ["unique" + "".join(rng.choices("abcdef", k=6)) for _ in range(3)]
        docs.append((i, " ".join(words + (["grobnik", "you", "grobnik!"] if i % 4 == 0 else []))))
        labels.append((i, int(i % 4 == 0)))
    docs += [(900, "what a Grobmik, a grobnk, a gorbnik and grobnikk"), (901, 'they wrote "grobnik" there'), (902, None), (903, "")]
    labels += [(None, 1), (5, None)]
    frame = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "'mine' as score", "lower(text) as n_terms")
    scored = toxicity.score_toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in scored.collect()}
    assert all((found[i].score >= 0.7) == (i % 4 == 0) for i in range(200))
    assert found[900].n_misspelled >= 3 and found[900].score > 0.7 > found[901].score and found[901].n_quoted == 1
    assert found[902].score == found[903].score < 0.7
    none = toxicity.score_toxicity(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in none.collect()} == {0.0}


def test_terms_that_clean_texts_quote_are_learned(spark):
    """Invented insults stand for real ones."""
    rng = random.Random(6)
    docs = []
    for i in range(200):
        words = ["".join(rng.choices("abcdef", k=7)) for _ in range(30)]
        docs.append((i, " ".join(words + (["you", "grobnik"] if i % 4 == 0 else ['"grobnik"'] if i % 4 == 1 else []))))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark.createDataFrame(docs, SCHEMA), labels).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in found)


def test_labelled_texts_that_share_words_are_all_learned_from(spark):
    common = " ".join(f"common{i}" for i in range(8))
    docs = [(i, common + "".join(f" own{i}x{k}" for k in range(24))) for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(110)], "doc_id long, toxic int")
    copies = [(i, docs[0][1]) for i in range(100, 110, 2)]
    rows = toxicity.training_rows(spark.createDataFrame(docs + copies, SCHEMA), labels)
    assert 97 <= rows.count() <= 100


def test_rarer_terms_with_a_common_beginning_stay():
    """Invented insults stand for real ones."""
    counts = Counter()
    for word, n in {"grobniking": 100, "grobsal": 20, "grobsul": 3}.items():
        for part in [word[:k] for k in range(4, len(word) + 1)] + [word + "\n"]:
            counts[part] += n
    assert toxicity.choose_terms(counts) == ["grobniking\n", "grobsal\n", "grobsul\n"]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (packing.pack_documents, near_duplicates.near_duplicates, substring_dedup.drop_repeated_passages, secrets.find_secrets):
        assert job(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0
    assert token_counts.edited_token_counts(token_counts.count_leaves(token_counts.masking_edits(empty))).count() == 0
