"""Quality rules, languages, source mixing, tokens and the whole pipeline on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken

from urbancarbon.llm import bpe, language, mixing, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, ids string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 0, 5, "own") for i, t, lang, source in rows], SCHEMA).repartition(2)


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 8)))
    return [" ".join(word() for _ in range(draw.randint(40, 160))) for _ in range(n)]


def test_quality_statistics_and_verdicts(spark):
    good = made_up_texts(120)
    bad = [re.sub(r"(\w+)", r"\1 ## $", t) for t in made_up_texts(60)]
    odd = [None, "", " \n ", "a\na\n\n a\na", "é # " * 80, "\n".join(["same line of words"] * 30), "w " * 5000 + "é|"]
    texts = good + bad + odd
    documents = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)] + [(None, 1, 0), (5, None, 0), (9999, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(documents, labels)
    rows = {row["doc_id"]: row for row in quality.judge_quality(documents, model, ["doc_id"]).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        assert tuple(rows[i])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and rows[i]["kept"])
    assert all(rows[i]["kept"] for i in range(120) if not rows[i]["base_failed"])
    assert not any(rows[i]["kept"] for i in range(120, 180))
    kept = quality.judge_quality(documents, model, documents.columns, only_kept=True)
    assert kept.schema == documents.schema
    assert {row["doc_id"] for row in kept.collect()} == {i for i, row in rows.items() if row["kept"]}
    assert quality.fit_quality(documents, labels.limit(0)) is None


def test_scores_follow_the_constraints():
    draw = np.random.default_rng(0)
    features = draw.random((3000, 3))
    good = (features[:, 0] + 0.3 * np.sin(9 * features[:, 0]) + 0.2 * features[:, 1] + 0.1 * draw.random(3000) < 0.7).astype(float)
    model = quality.train(features, good, np.array([-1, 0, 1]))
    assert ((model.score(features) > 0) == good).mean() > 0.9
    steps = np.linspace(0, 1, 50)
    for row in features[:50]:
        falling, rising = np.tile(row, (50, 1)), np.tile(row, (50, 1))
        falling[:, 0], rising[:, 2] = steps, steps
        assert (np.diff(model.score(falling)) <= 1e-9).all() and (np.diff(model.score(rising)) >= -1e-9).all()


def test_languages_are_learned(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.identify_languages(documents, *language.learn_languages(documents.where(~language.held_out())))
    judged = found.where("held_out").join(documents.where("lang is not null and n_chars > 100"), "doc_id")
    assert judged.count() > 100 and judged.where("lang = lang_pred").count() > 0.95 * judged.count()
    odd = frame(spark, [(1, None, None, None), (2, "12 !?", None, None), (3, "", None, None), (4, "the", None, None)])
    rows = {r["doc_id"]: r for r in language.identify_languages(odd, ["en"], np.ones((1, language.DIMENSIONS), np.float32)).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert language.identify_languages(odd, *language.learn_languages(odd)).where("lang_pred = 'und'").count() == 4


def test_targets_share_out_the_excess():
    assert mixing.targets([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 130 * 2 / 3, 130 / 3])
    assert mixing.targets([0, 0], [5, 2], 0, 2) == [0, 0]


def test_mixture(spark):
    texts = made_up_texts(900)
    rows = [(i, t, None, ("a", "b", "Z", None)[min(i % 7, 3)]) for i, t in enumerate(texts)] + [(5000, None, None, "empty"), (5001, None, None, None)]
    documents = frame(spark, rows)
    found = mixing.mix_sources(documents).collect()
    assert len(found) == len(rows)
    names = sorted({r[3] for r in rows if r[3]}) + [None]
    assert names == ["Z", "a", "b", "empty", None]
    size = {n: sum(len((t or "").split()) for _, t, _, s in rows if s == n) for n in names}
    aims = dict(zip(names, mixing.targets([size[n] for n in names], [5, 2, 1, 5, 2], 1.5 * sum(size.values()), 2)))
    for name in names:
        own = [r for r in found if r["source"] == name]
        assert {r["source_size"] for r in own} == {size[name]} and own[0]["target"] == pytest.approx(aims[name])
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(aims[name], abs=max((r["size"] for r in own), default=0) / 2 + 1)
        assert all(0 <= r["copies"] <= 2 for r in own)
    mixed = mixing.mixed_documents(documents)
    assert mixed.schema == documents.schema
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]})
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mixture_of_documents_without_ids_of_their_own(spark):
    texts = made_up_texts(600)
    documents = frame(spark, [(None if i % 3 else 7, t, None, "ab"[i % 2]) for i, t in enumerate(texts)])
    found = mixing.mix_sources(documents).collect()
    for name in "ab":
        own = [r for r in found if r["source"] == name]
        assert len(own) == 300 and sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=max(r["size"] for r in own))
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(documents.repartition(5)).collect()))


def test_tokens_equal_those_of_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    ranks = bpe.read_ranks(path)
    own = tiktoken.Encoding("own", pat_str=bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    texts = [*made_up_texts(20), None, "", "  \n\n x y　 ", "I'll 've 12345 ½ é", "日本語 🙂👍🏽 <|endoftext|> <unk> ▁", "a" * 3000, "\0\x1c\x85", "don't " * 4000]
    documents = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    rows = {r["doc_id"]: r for r in bpe.token_digests(documents, path).collect()}
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert tuple(rows[i]) == (i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    encoded = bpe.encode_documents(documents, path)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "size", "ids", "decodes"]
    assert all(r["decodes"] and r["ids"] == own.encode_ordinary(texts[r["doc_id"]] or "") for r in encoded.collect())
