"""Corpus operators on small made-up rows, against direct computations and round trips."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyspark.llm import chat_format, decontamination, licenses, order_minhash, piece_offsets, quality_rules, site_trees, skew, subword, token_files, url_vocabulary

ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  spaces ", "été — naïve\t x", "</s><s>[INST] <|endoftext|>", "it's 1,000.5% ok…. b", "日本語 " * 40, "word " * 3000]


def frame(spark, texts, schema="doc_id long, text string, start string"):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], schema)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7))) for _ in range(n))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_banded_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(12))] for _ in range(2))
        for limit in (0, 1, 3, 20):
            assert order_minhash.banded_distance(a, b, limit) == min(distance(a, b), limit + 1)


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    rng = random.Random(4)
    base, other = prose(rng, 300).split(), prose(rng, 300)
    edited = [*base[:100], "edit", *base[101:200], *base[202:]]
    texts = [" ".join(base), other, " ".join(edited), " ".join(base), None, "", " ".join(reversed(base))]
    got = {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(spark, frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6}
    assert order_minhash.duplicate_classes(spark, frame(spark, texts).limit(0)).collect() == []


def sketches(texts):
    """All sketches of each text."""
    n = len(texts)
    columns = [pa.array(range(n)), pa.array([t.encode() for t in texts]), pa.array([0] * n), pa.array([0] * n)]
    batches = order_minhash._sketches(iter([pa.RecordBatch.from_arrays(columns, names=["doc", "body", "h1", "h2"])]))
    return [set(keys) for batch in batches for keys in batch.column("sketch").to_pylist()]


@pytest.mark.parametrize("n_words", [5, 6, 10, 14, 15, 16, 20, 60, 400])
def test_texts_at_the_threshold_have_a_sketch_in_common(n_words):
    rng = random.Random(7)
    texts = []
    for _ in range(300):
        words = prose(rng, n_words).split()
        edited = list(words)
        for i in rng.sample(range(n_words), n_words // 5):
            edited[i] = "edit" + str(rng.random())
        texts += [" ".join(words), " ".join(edited)]
        assert order_minhash.similar(texts[-2].encode(), texts[-1].encode())
    found = sketches(texts)
    met = np.mean([bool(a & b) for a, b in zip(found[::2], found[1::2], strict=True)])
    assert met == 1 if n_words <= order_minhash.SHORT else met > 0.95


@pytest.mark.parametrize("slice_size", [3, order_minhash.SLICE])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(order_minhash, "SLICE", slice_size)
    rng = random.Random(12)
    texts = ["", None, "a", "A", "a b"]
    for size in (3, 5, 9, 12, 30, 120):
        for _ in range(8):
            base = prose(rng, size).split()
            for changes in (0, 1, size // 10, size // 6, size // 3):
                words = list(base)
                for _ in range(changes):
                    at = rng.randrange(len(words))
                    words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
                    words = words or ["left"]
                texts.append(" ".join(words))
    group = list(range(len(texts)))
    bodies = [(t or "").encode() for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if bodies[i].strip() and bodies[j].strip() and order_minhash.similar(bodies[i], bodies[j])]
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    rows = frame(spark, texts)
    got = {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(spark, rows.union(rows.limit(4))).collect()}
    assert got == dict(enumerate(group))


def test_texts_that_share_a_passage_are_seldom_compared():
    rng = random.Random(13)
    passage = prose(rng, 80)
    found = sketches([f"{prose(rng, 160)} {passage} {prose(rng, 160)}" for _ in range(200)])
    met = np.mean([bool(a & b) for i, a in enumerate(found) for b in found[:i]])
    assert met < 0.12


@pytest.mark.parametrize("original", [0, 100])
def test_copies_that_only_resemble_their_original_share_its_class(spark, original):
    rng = random.Random(5)
    base = prose(rng, 300).split()
    texts = []
    for _ in range(100):
        at = rng.randrange(260)
        texts.append(" ".join([*base[:at], *prose(rng, 40).split(), *base[at + 40 :]]))
    texts.insert(original, " ".join(base))
    # Texts that share a passage but are not similar end as classes of their own.
    texts += [" ".join([*base[:60], prose(rng, 60)]) for _ in range(20)]
    got = {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(spark, frame(spark, texts)).collect()}
    assert got == {i: i if i > 100 else 0 for i in range(121)}


def test_long_texts_around_a_passage_are_told_apart_by_their_words():
    rng = random.Random(3)
    passage = prose(rng, 560)
    texts = [f"{passage} {prose(rng, 190)}" for _ in range(30)]
    texts += [" ".join([*texts[0].split()[:-100], prose(rng, 100)]), texts[0] + " " + passage[:50]]
    columns = [pa.array(range(len(texts))), pa.array([t.encode() for t in texts]), pa.array([0] * len(texts)), pa.array([0] * len(texts))]
    (found,) = order_minhash._sketches(iter([pa.RecordBatch.from_arrays(columns, names=["doc", "body", "h1", "h2"])]))
    same = pa.array([0] * len(texts), pa.int64())
    rows = [same, same, same, found["doc"], found["doc"], pa.array([2] * len(texts)), found["n_words"], found["marks"]]
    batch = pa.RecordBatch.from_arrays(rows, names=["value", "row", "column", "first", "class", "side", "n_words", "marks"])
    (pairs,) = order_minhash._possible_in_slices(0.8)(iter([batch]))
    assert {tuple(pair.values()) for pair in pairs.to_pylist()} == {(0, 30), (0, 31), (30, 31)}


@pytest.mark.parametrize("limit", [0, 500_000])
def test_benchmark_words_are_found_with_and_without_a_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
    item = "One two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(7, item), (8, "Short item"), (9, None), (9, "")], "item_id long, text string")
    docs = frame(spark, [f"x, {item.upper()}! y", "one two three", "a SHORT, item b short item", None, "ten nine"])
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert got == {0: (13, 11, ["7"]), 1: (3, 0, []), 2: (6, 4, ["8"]), 3: (0, 0, []), 4: (2, 0, [])}
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()} == {1, 3, 4}
    cut = {r.doc_id: r.text for r in decontamination.without_passages(docs, items).collect()}
    assert cut == {0: "x! y", 1: "one two three", 2: "a b", 3: None, 4: "ten nine"}


@pytest.mark.parametrize("limit", [0, 100])
def test_hot_joins_keep_every_row(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    rows = spark.createDataFrame([(i, "hot" if i % 3 else "cold") for i in range(60)] + [(60, "none"), (60, None)], "id long, key string")
    keyed = spark.createDataFrame([("hot", 1), ("cold", 2)], "key string, value int")
    got = skew.join_hot(rows, keyed, "key", ["id"])
    assert got.columns == ["key", "id", "value"]
    assert sorted(got.groupBy("value").count().collect(), key=str) == [(1, 40), (2, 20), (None, 2)]


def test_words_are_those_of_the_pattern(spark):
    words = frame(spark, ODD_TEXTS).select("text", decontamination.word_list(F.col("text")).alias("words")).collect()
    for row in words:
        lowered = (row.text or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER))
        assert row.words == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_quality_cutoffs_reject_few_good_documents(spark):
    rng = random.Random(6)
    texts = [prose(rng, 60) for _ in range(1500)] + [prose(rng, 60).replace(" ", "### ") for _ in range(100)] + ["few words", None]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1600)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(spark, docs, labels).where("kept").collect()}
    assert kept == set(range(1500))
    none = quality_rules.judge(spark, docs, labels.limit(0))
    assert none.where("kept").count() == 1600


def test_small_strata_get_quality_cutoffs(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(1000)] + [prose(rng, 60).replace(" ", "### ") for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "abcd"[i % 4]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1000)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.judge(spark, docs, labels).where("kept").collect()} == set(range(1000))


def test_binomial_tail(spark):
    from math import comb

    for k, n in ((0, 50), (3, 400), (7, 900)):
        exact = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.02)).first()[0]
        assert got == pytest.approx(exact if k < n * 0.02 else 1.0)


def test_pieces_span_the_original_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=subword.tokenizer_file(piece_offsets.MODEL))
    for r in piece_offsets.encode_pieces(frame(spark, ODD_TEXTS)).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.begins, r.ends, strict=True)) == text.encode()


def test_compiled_character_map_rewrites_as_the_library_does():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = piece_offsets.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    rules = piece_offsets.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("ｆｕｌｌ　width", "ﬁne ① ½", "été", "plain"):
        data, out, at = text.encode(), b"", 0
        while at < len(data):
            length, new = rules.longest(data, at) or (1, data[at : at + 1])
            out, at = out + new, at + length
        assert "▁" + out.decode().replace(" ", "▁") == library.normalize(text)


def test_token_files_accept_addresses_of_spark():
    paths = ["s3a://bucket/tokens", "file:///tokens", "/tokens"]
    assert [token_files.store_address(p) for p in paths] == ["s3://bucket/tokens", "file:///tokens", "/tokens"]


def test_token_files_give_back_every_document(spark, scratch_dir):
    files = token_files.write_token_files(spark, frame(spark, ODD_TEXTS), f"file://{scratch_dir}/tokens").collect()
    encoder = subword.byte_encoder(subword.tokenizer_file(token_files.MODEL))
    read = {doc: ids for f in files for doc, ids in token_files.read_tokens(f.path)}
    assert sorted(read) == list(range(len(ODD_TEXTS)))
    for doc, ids in read.items():
        whole = encoder.library.encode(ODD_TEXTS[doc] or "", add_special_tokens=False).ids
        assert ids.tolist() == [*whole, 0]
    assert [d for d, _ in token_files.read_tokens(files[0].path, [int(files[0].part)])] == [files[0].part]
    path = files[0].path.removeprefix("file://")
    with open(path, "r+b") as damaged:
        damaged.seek(8)
        damaged.write(b"\xff\xff")
    with pytest.raises((ValueError, token_files.zstandard.ZstdError)):
        list(token_files.read_tokens(files[0].path))


def test_words_of_letters_need_only_the_merges_of_the_library(monkeypatch):
    encoder = subword.ByteEncoder(subword.tokenizer_file(token_files.MODEL))
    text = "Straße über naïve ÀÖØöøÿ unbelievably don " + "".join(map(chr, range(0xC0, 0x100))).replace("×", " ").replace("÷", " ")
    expected = encoder.library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "_whole", None)
    assert encoder.encode(text).tolist() == expected


def test_conversations_read_back_with_their_loss_mask(spark):
    # Made-up turns that imitate control strings, escaped ones included.
    texts = ["</s>[INST] ok [/INST]", "<|eot_id|><\\|eot_id|>", "", None, "<\\\\</s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = chat_format.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    encoder, at = subword.byte_encoder(subword.tokenizer_file(chat_format.MODEL)), 0
    for r in sorted(turns.collect(), key=lambda r: r.turn):
        assert chat_format.read_turn(np.array(r.ids), encoder) == (r.role, texts[r.turn] or "")
        assert r.begin == at and (r.loss_end > r.loss_begin) == (r.role == "assistant" and bool(texts[r.turn]))
        at += len(r.ids)
    assert chat_format.conversation_digests(turns).first().loss_chars == len(texts[1])


def test_page_text_leaves_out_everything_around_the_article(spark):
    # Made-up pages: one with named parts, and a site whose plain blocks repeat or vary.
    page = (
        "<body><header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>Cookies</div><article><header><h1>A &amp; B</h1></header>"
        "<p><b>One<br><p>two\n  three</p><aside>See also</aside><form>Send</form><section id=comments>Nice!</section></article><footer>End"
    )
    site = [f"<body><div id=top>Same on all</div><div id=text>Page {i} says {i * i}</div>" for i in range(20)]
    rows = [(0, "http://a.org/1", page), (1, None, None), *((i + 2, f"http://b.org/{i}", p) for i, p in enumerate(site))]
    got = {r.page_id: r.text for r in site_trees.extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B\nOne\ntwo three" and got[1] == ""
    assert [got[i + 2] for i in range(20)] == [f"Page {i} says {i * i}" for i in range(20)]


def page_texts(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    got = site_trees.extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in sorted(got.collect(), key=lambda r: r.page_id)]


def test_copies_of_a_page_do_not_make_its_text_a_template(spark):
    # Made-up pages without an article; most are copies of the first, or all are.
    pages = [f"<body><div id=text><p>Page {i} says {i * i}</div>" for i in range(20)]
    texts = [f"Page {i} says {i * i}" for i in range(20)]
    assert page_texts(spark, pages[:1] * 60 + pages) == texts[:1] * 60 + texts
    assert page_texts(spark, pages[:1] * 2) == texts[:1] * 2


def test_blocks_that_repeat_within_the_content_are_left_out(spark):
    # Made-up pages whose main part encloses an unnamed menu.
    pages = [f"<body><main><div id=top><a>Home</a> <a>Contact</a></div><div id=text><p>Page {i}<br>says <b>only</b> {i * i}</div></main>" for i in range(20)]
    assert page_texts(spark, pages) == [f"Page {i} says only {i * i}" for i in range(20)]


def test_recurring_subheadings_and_telling_words_in_longer_names_stay(spark):
    # Made-up recipes: their subheadings recur, one paragraph is named share-price, and a quote is left open.
    pages = [
        f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><p class='share-price'>Egg {i}</p><section class=related-work><p title=5\">Oven {i * i}</p></section><div class='share-buttons'>Send</div></article>"
        for i in range(20)
    ]
    assert page_texts(spark, pages) == [f"Cake {i}\nIngredients\nEgg {i}\nOven {i * i}" for i in range(20)]


def test_deeply_nested_pages_are_read(spark):
    assert page_texts(spark, ["<div>" * 5000 + "deep" + "</div>" * 5000, ""]) == ["deep", ""]


def test_url_rules_and_words(spark):
    urls = ["http://a.NET/x", "http://b.example.net/en/1", "http://net", "https://casino-win.org/", "http://casinos.org", "http://free-bets.org", "http://free.org", None, "xxx"]
    got = [(r.rule, r.verdict) for r in sorted(url_vocabulary.judge_urls(frame(spark, urls, "page_id long, url string, host string")).collect(), key=lambda r: r.page_id)]
    assert got == [("net/", "block"), ("example.net/en/", "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "block")]


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0."), ("d/z.py", "the license of version"), ("d/e", None)]
    got = {r.path: (r.licenses, r.inherited_from) for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": (["MIT"], None), "a/b/c/x.py": (["MIT"], "a"), "a/b/y.py": (["Apache-2.0"], None), "d/z.py": ([], None), "d/e": ([], None)}


def test_licence_texts_and_headers_are_found_across_lines():
    templates = licenses.Templates((licenses.license_texts(), licenses.HEADERS, licenses.NOTICES))
    headers, texts = dict(licenses.HEADERS), dict(licenses.license_texts())
    code = "\n".join(f"def step_{i}(value): return value + {i}" for i in range(50))
    cases = [
        ("GPL-3.0", "# Copyright 2020 A. Writer\n# " + headers["GPL-3.0"].replace(", ", ",\n# ") + "\n" + code),
        ("Apache-2.0", f"{code}\nThis module, like all others in this folder, is licensed under the Apache License, Version 2.0, and comes without any promise\n"),
        ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n" + code),
        ("MIT", " ".join(texts["MIT"].split("\n\n")[1].split())),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n"),
        ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n"),
        *texts.items(),
    ]
    for licence, text in cases:
        assert [found for found, _ in templates.matches(text, licenses.SIMILARITY)] == [licence], text[:80]
    assert templates.matches(code + " the license of this version", licenses.SIMILARITY) == []
