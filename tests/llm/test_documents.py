"""Operators on documents, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordersmith.llm import bpe, mixing, near_copies, pii, quality, queries, repeats, sharding, toxicity

ODD = [None, "", " \t ", "one", "One", "one two", "x" * 30_000, "long text " * 3_000, "the same words here", "the same words here"]


def words(seed, count):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdehilnorst") for _ in range(pick.randint(2, 8))) for _ in range(count))


def repeats_by_force(texts):
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(part)
        left.append(bytes(c for c, g in zip(data, gone, strict=True) if not g))
    return left


def test_repeats_equal_brute_force(documents):
    shared, other = words(1, 40), words(2, 60)
    texts = [*ODD, words(3, 50) + shared, shared + words(4, 20), other, "é" + other[5:] + shared, "ab" * 90, shared[:99], shared[:100]]
    rows = sorted(repeats.remove_repeats(documents(*texts)).collect())
    assert [bytes(r.kept) for r in rows] == repeats_by_force(texts)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)
    assert repeats.remove_repeats(documents("a").limit(0)).count() == 0


def components_by_force(texts, length):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set())
    name = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    return [(len(s), n) for s, n in zip(sets, name, strict=True)]


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies_equal_brute_force(documents, length):
    base = words(5, 200).split()
    texts = [*ODD, " ".join(base)]
    for i in range(12):  # a chain: each text changes a few more words
        base[i * 9 : i * 9 + 3] = words(100 + i, 3).split()
        texts.append(" ".join(base))
    rows = near_copies.near_copies(documents(*texts), length).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == components_by_force(texts, length)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_corpus_keeps_texts_that_only_share_phrases(spark, documents):
    text = words(7, 300).split()
    other = list(text)
    other[10::20] = words(8, 15).split()  # 0.82 of the word pairs stay, but 0.6 of the runs of five
    docs = documents(" ".join(text), " ".join(other), " ".join(text[:-2]))
    assert [r.component_id for r in near_copies.near_copies(docs, 2).orderBy("doc_id").collect()] == [0, 0, 0]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()) == [0, 1]


def test_only_listed_documents_are_shuffled(spark, capsys):
    rows = spark.range(2_000).selectExpr("id AS class", "'some text' AS text")
    names = spark.range(0, 3_000, 100).selectExpr("id AS node", "id AS component")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        listed = near_copies._listed(rows, names)
        assert sorted(r["class"] for r in listed.collect()) == list(range(0, 2_000, 100))
        near_copies._listed(rows, names).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert 0 < plan.index("Exchange hashpartitioning(class") < plan.index("BroadcastHashJoin")


def test_encoding_equals_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = queries.vocabulary_file()
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, words(6, 300), "It's <|endoftext|> ΑΣ ½ ² 日本 é e\u0301 🙂!!! a\x1cb", "aaaaaa hahaha", "a</w>b w></w> </w>", "banana" * 7_000]
    for row, text in zip(bpe.encode_and_decode(documents(*texts), path).orderBy("doc_id").collect(), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_pseudonyms_keep_format_and_links(documents):
    # personal data made up for the test
    text = "card 4111 1111 1111 1111, a.b@mail.example.com, 192.168.0.1, 078-05-1120, 2024-02-29, (212) 555-0100"
    changed, again, plain, null = (r.text for r in pii.pseudonymize(documents(text, "again " + text, "4111 1111 1111 1112 and 2024-02-30", None), "key").orderBy("doc_id").collect())
    assert again == "again " + changed and plain == "4111 1111 1111 1112 and 2024-02-30" and null is None
    shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d", "9", re.sub(r"(\d+\.){3}\d+", "ip", s)))
    assert shape(changed) == shape(text)
    assert not any(value in changed for value in re.findall(r"[\w.@-]*\d[\w.@-]*", text) if len(value) > 4)


def test_credential_names_in_any_case_and_with_prefix(documents):
    # credentials made up for the test
    names = ["token = ", "TOKEN = ", "Password: ", "API_KEY=", "db_password=", "--app.Secret=", "AKIA_TOKEN="]
    rows = pii.pseudonymize(documents(*[f"set {name}9233A8ECF7C5 now" for name in names]), "key").orderBy("doc_id").collect()
    assert all(r.n_replaced == 1 and r.text.startswith(f"set {name}") and r.text.endswith(" now") for r, name in zip(rows, names, strict=True))
    assert len({r.text.split()[-2].split("=")[-1] for r in rows}) == 1 and "9233A8ECF7C5" not in rows[0].text


def test_bank_accounts_in_groups(documents):
    # example accounts and a test card number, with words made up around them
    accounts = ["DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034", "GB29 NWBK 6016 1331 9268 19"]
    texts = [f"to {a} EUR 2024" for a in accounts] + [a.replace(" ", "") for a in accounts] + ["AT12 4111 1111 1111 1111", "DE88 3704 0044 0532 0130 00"]
    rows = [r.text for r in pii.pseudonymize(documents(*texts), "key").orderBy("doc_id").collect()]
    for account, grouped, plain in zip(accounts, rows[:3], rows[3:6], strict=True):
        new = grouped.removeprefix("to ").removesuffix(" EUR 2024")
        assert new != account and new.replace(" ", "") == plain and [*map(len, new.split())] == [*map(len, account.split())]
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert rows[6].startswith("AT12 4") and rows[6] != texts[6] and rows[7] == texts[7]


def test_marked_telephone_numbers_of_any_area(documents):
    # telephone numbers made up for the test
    forms = ["+1 (017) 555-7713", "(017) 555-7713", "+10175557713", "1-017-555-7713", "1 (017) 555-7713"]
    rows = pii.pseudonymize(documents(*forms, "017-555-7713 and 10175557713"), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * len(forms) + [0]
    shape = lambda text: re.sub(r"\d", "9", text)
    assert [shape(r.text) for r in rows[:-1]] == [shape(form) for form in forms]
    assert len({re.sub(r"\D", "", r.text)[-10:] for r in rows[:-1]}) == 1 and "0175557713" not in re.sub(r"\D", "", rows[0].text)


def test_telephone_numbers_stay_distinct(spark):
    # every area code with an exchange code on either side of the plan's bounds
    numbers = spark.range(1_000 * 4).select(F.format_string("(%03d) %03d-0100", F.floor(F.col("id") / 4), F.element_at(
        F.array(*map(F.lit, (0, 199, 200, 999))), (F.col("id") % 4 + 1).cast("int"))).alias("text"))
    rows = pii.pseudonymize(numbers.withColumn("old", F.col("text")), "key").collect()
    planned = lambda text: text[1] > "1" and text[6] > "1"
    assert len({r.text for r in rows}) == 4_000 and all(re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", r.text) for r in rows)
    assert all(planned(r.text) == planned(r.old) for r in rows)


def test_index_permutation_is_one_to_one(spark):
    moved = spark.range(21 * 487).select(pii.permute_index(F.col("id"), 21, 487, "key", "date").alias("m"))
    assert moved.agg(F.countDistinct("m"), F.min("m"), F.max("m")).first() == (21 * 487, 0, 21 * 487 - 1)


def test_mix_meets_its_targets(spark, documents):
    docs = documents(*[words(i, 5 + i % 40) for i in range(600)], None, "").withColumn("source", F.when(F.col("doc_id") % 4 > 0, F.concat(F.lit("s"), F.col("doc_id") % 4)))
    mix = mixing.mix_sources(docs).cache()
    size = {r.source: r.size for r in mix.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    open_sources, left, target = dict(zip(["s1", "s2", "s3", None], [5, 2, 1, 5], strict=True)), 1.5 * sum(size.values()), {}
    while over := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * size[s]]:
        target |= {s: 2.0 * size[s] for s in over}
        left -= sum(target[s] for s in over)
        open_sources = {s: w for s, w in open_sources.items() if s not in over}
    target |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    for row in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert row.target == pytest.approx(target[row.source]) and abs(row.taken - row.target) <= 0.02 * row.target
    assert mix.filter("taken > 2 * size").isEmpty()
    # the closest mix has one exponent per source: log(rate) grows with the size, up to the limit of 2 copies
    exponents = mix.filter("size > 0 and rate < 2").groupBy("source").agg(F.min(F.ln("rate") / F.col("size")).alias("a"), F.max(F.ln("rate") / F.col("size")).alias("b")).collect()
    assert exponents and all(r.a == pytest.approx(r.b) for r in exponents)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    owner = sharding.claim_slots(names, 1_009)
    fewer = sharding.claim_slots(names[:-1], 1_009)
    assert max(map(owner.count, range(10))) - min(map(owner.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(owner, fewer, strict=True) if a != 9) < 250
    with pytest.raises(ValueError, match="prime"):
        sharding.claim_slots(names, 1_000)


def test_shard_of_every_row(documents):
    placed = sharding.assign_shards(documents(*ODD).withColumn("shard", F.lit(1)), ["text"], ["a", "b", "c"], 13).collect()
    assert len(placed) == len(ODD) and {r.shard for r in placed} <= {"a", "b", "c"}
    assert len({r.shard for r in placed if r.text == "the same words here"}) == 1


def test_sharded_documents_are_whole(spark, tables):
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet")
    placed = queries.sharded_documents(spark, tables("sf0.001"))
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert placed.filter("shard is null").isEmpty() and sorted(placed.select(*docs.columns).collect()) == sorted(docs.collect())


@pytest.mark.parametrize(("query", "label", "least"), [(queries.document_quality, "quality", 0.97), (queries.document_toxicity, "toxic", 0.94)])
def test_held_out_accuracy(spark, tables, query, label, least):
    labels = spark.read.parquet(tables("sf0.1") + "/labels.parquet")
    held = query(spark, tables("sf0.1")).filter("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_scores_of_odd_texts(spark, tables, documents):
    folder = tables("sf0.001")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        model = fit(docs, labels)
        scores = [r.score for r in score(documents(*ODD), model).orderBy("doc_id").collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[-1] == scores[-2]
        assert score(documents("a").limit(0), model).count() == 0
