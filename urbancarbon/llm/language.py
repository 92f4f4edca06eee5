"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of signs.  A run of three letters is bound into one vector by permuting the letters'
vectors by position and multiplying them; a text is the sum of its runs, and a language the sum of its training texts.
A text gets the language whose vector makes the least angle with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.blocks import text_blocks

DIMENSIONS = 512
TEXTS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
BLOCK = 1 << 20

#: Letters share this many random vectors; 0 stands for what lies between words.
SYMBOLS = 4093
_LETTERS = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS + 1, DIMENSIONS))
_is_letter: list[np.ndarray] = []


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of texts, each of length 1, and which texts have a letter; without one the vector is 0."""
    if not _is_letter:
        _is_letter.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    joined = "".join(f" {t.lower()} \n" for t in texts)
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter[0][code]
    symbol = np.where(letter, code % SYMBOLS + 1, 0).astype(np.int64)
    ends = np.cumsum([0, *(len(t.lower()) + 3 for t in texts)])
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    keep = letter | np.concatenate([[True], letter[:-1]])
    symbol, row = symbol[keep], row[keep]
    runs = (symbol[:-2] * (SYMBOLS + 1) + symbol[1:-1]) * (SYMBOLS + 1) + symbol[2:]
    within = (row[:-2] == row[2:]) & (symbol[1:-1] > 0)
    found, which = np.unique(runs[within], return_inverse=True)
    first, second, third = found // (SYMBOLS + 1) ** 2, found // (SYMBOLS + 1) % (SYMBOLS + 1), found % (SYMBOLS + 1)
    bound = np.roll(_LETTERS, 2, axis=1)[first] * np.roll(_LETTERS, 1, axis=1)[second] * _LETTERS[third]
    counts = np.bincount(row[:-2][within] * len(found) + which, minlength=len(texts) * len(found)).reshape(len(texts), len(found))
    out = counts.astype(np.float32) @ bound
    size = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.maximum(size, 1e-9), np.bincount(row[symbol > 0], minlength=len(texts)) > 0


def _texts(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    for block in text_blocks(column, BLOCK):
        for at in range(block.first, block.last, 256):
            end = min(at + 256, block.last)
            yield at, end, [t.as_py() or "" for t in column.slice(at, end - at)]


def learn_languages(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Prototypes of the languages in ``lang``, from about ``texts_per_language`` texts of each, chosen by a hash of their id."""
    labelled = documents.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1_000_000, texts_per_language * 1_000_000 // n + 1))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for at, end, texts in _texts(batch.column("text")):
                for lang, vector in zip(langs[at:end], profiles(texts)[0], strict=True):
                    total[lang] = total.get(lang, 0) + vector.astype(np.float64)
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "total": [v.tolist() for v in total.values()]})

    parts = labelled.where(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(add, "lang string, total array<double>").collect()
    names = sorted({row["lang"] for row in parts})
    sums = np.array([np.sum([row["total"] for row in parts if row["lang"] == name], axis=0) for name in names]).reshape(-1, DIMENSIONS)
    return names, (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame, names: list[str], prototypes: np.ndarray) -> DataFrame:
    """Per document, ``lang_pred`` and the cosine with that language as ``score``, at least 0.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in _texts(batch.column("text")):
                vectors, spoken = profiles(texts)
                near = vectors @ prototypes.T if names else np.zeros((len(texts), 1))
                best = near.argmax(axis=1)
                known = spoken & bool(names)
                score = np.where(known, np.clip(near.max(axis=1), 0, 1), 0).astype(float)
                said = [names[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist(), strict=True)]
                rows = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(said, pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(judge, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
