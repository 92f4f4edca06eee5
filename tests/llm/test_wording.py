"""Source audit, periodic runs and license wording, against plain statements of the same rules on made-up documents."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from table_checks import assert_matches_sql

from urbancarbon.llm import corpus_sql, divergence, jobs, license_templates, licenses, runs

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, runs string, found string, size string"


def frame(spark, texts, langs=("en",), sources=("a",)):
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], 7, "own", "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_source_audit_matches_sql(spark, sf001):
    assert_matches_sql(jobs.source_audit(spark, sf001), sf001, corpus_sql.SOURCE_AUDIT_SQL)


def test_source_audit_of_odd_rows(spark, scratch_dir):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["Tree", "tree", "été", "ÉTÉ", "a-b", "x1y", "日本", "zoo", "ant"]) for _ in range(draw.randint(1, 40))) for _ in range(400)]
    texts += [None, "", "12 34", *["same text twice"] * 40, "word " * 30_000]
    documents = frame(spark, texts, ("en", "en", None, "de"), ("a", "b", None, "", "C"))
    alone = frame(spark, ["!", None], ("fr",), ("a", "b"))
    documents = documents.unionByName(alone)
    documents.coalesce(1).write.parquet(f"{scratch_dir}/documents")
    part = next(name for name in os.listdir(f"{scratch_dir}/documents") if name.endswith(".parquet"))
    os.link(f"{scratch_dir}/documents/{part}", f"{scratch_dir}/documents.parquet")
    found = divergence.audit_sources(documents)
    assert_matches_sql(found, scratch_dir, corpus_sql.SOURCE_AUDIT_SQL)
    assert [tuple(r) for r in found.where("lang = 'fr'").orderBy("source").collect()] == [("fr", "a", "pair", "b", 0, 1), ("fr", "b", "pair", "a", 0, 1)]
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_text(draw: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(draw.randint(0, 8)):
        phrase = [draw.choice("ab" if draw.random() < 0.6 else "abcdé") for _ in range(draw.randint(1, 12))]
        words += (phrase * 9)[: len(phrase) * 4 + draw.randint(-3, 8)] if draw.random() < 0.6 else phrase
    return words


def test_runs_match_trying_every_period(spark):
    draw = random.Random(2)
    texts = [periodic_text(draw) for _ in range(400)]
    odd = {1000: None, 1001: "", 1002: " \n\t", 1003: "w " * 30_000, 1004: "a\nb\ta b\x0ba b a  b", 1005: "a\x1cb " * 6}
    rows = [(i, " ".join(t), "x", "x") for i, t in enumerate(texts)] + [(i, t, "x", "x") for i, t in odd.items()] + [(0, " ".join(texts[0]), "y", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words string").repartition(3)
    found = runs.periodic_runs(documents).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", (" ".join(texts[row.doc_id]) if row.doc_id < 1000 else odd[row.doc_id]) or "")
        expected = plain_runs(words) if len(words) < 1000 else [(0, 30_000, 1)]
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), expected, " ".join(w for i, w in enumerate(words) if i not in gone))
    assert runs.run_digests(documents.limit(0)).count() == 0


def test_long_periods_across_blocks_of_texts():
    phrase = np.random.default_rng(1).integers(0, 50, 30_011)
    words = np.concatenate([np.arange(100, 5000), np.tile(phrase, 5)[: 4 * len(phrase)], np.arange(6000, 9000)])
    assert runs.find_runs(words).tolist() == [[4900, 4 * 30_011, 30_011]]
    assert runs.find_runs(words[:-3001]).tolist() == []


def written_out(markup: str, options: bool, names: str | None = None) -> str:
    """A text that fits a template, with its optional regions or without, and with replaced wording if asked for."""
    inner = re.compile(r"<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", re.DOTALL)
    while inner.search(markup):
        markup = inner.sub(r" \1 " if options else " ", markup)
    return re.sub(r'<<var;name="(.*?)";original="(.*?)";match=".*?">>', lambda m: names if names and m[1] in ("copyright", "holders") else m[2], markup, flags=re.DOTALL)


@pytest.mark.parametrize("label", license_templates.TEMPLATES)
def test_templates_accept_only_their_wording(label):
    template = licenses.Template(license_templates.TEMPLATES[label])
    for options in (True, False):
        # The name is made up for the test.
        for names in (None, "Copyright 1999 Zoë & Söhne, all of them"):
            text = licenses.plain_words(written_out(license_templates.TEMPLATES[label], options, names).upper().replace("Ë", "ë").replace("Ö", "ö").encode())
            begin = text.find(template.first)
            assert begin >= 0 and template.end(text, begin) == len(text) - 1
            tail = text[begin:].split()
            changed = b" " + b" ".join([*tail[:-1], b"otherwise"]) + b" "
            assert template.end(changed, 0) < len(changed) - 1


def test_license_labels(spark):
    mit = written_out(license_templates.TEMPLATES["mit"], True)
    texts = ["Released under the MIT License.", "cc-by cc by CC BY-NC 4.0", mit, mit.replace("free of charge", "at a price"), None, "", "GNU  General\nPublic License; Apache License",
             "apache licenses", "Under CC BY-NC 4.0!", "éCC BY", "cc by " * 30_000]
    rows = {r.doc_id: tuple(r)[1:] for r in licenses.license_labels(frame(spark, texts)).collect()}
    assert rows[0] == (5, 1, 3, 3, "mit", "mit,mit-notice", 0.8)
    assert rows[1][:5] == (9, 3, 0, 4, "cc-by") and rows[1][5] == "cc-by"
    assert rows[2][5] == "mit" and rows[2][6] > 0.9 and rows[3][5] == "mit" and rows[3][6] < 0.1
    assert rows[4] == rows[5] == (0, 0, None, None, "", "", 0.0)
    assert rows[6][:6] == (6, 2, 0, 4, "apache,gpl", "apache,gpl")
    assert rows[7][:6] == (2, 0, None, None, "", "")
    assert rows[8][5] == "cc-by,cc-by-nc-4.0"
    assert rows[9][1] == 0
    assert rows[10][:4] == (60_000, 30_000, 0, 59_998)
    assert licenses.license_labels(frame(spark, ["x"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        licenses.Template("<<beginOptional>>only<<endOptional>>")
