"""Quality rules: document statistics scored by boosted trees that are trained here.

Fixed rules refuse texts that are too short or mostly repeat themselves.  The others are judged by gradient-boosted
trees over statistics of the text.  The trees are held as flat numpy arrays, and a batch of documents walks down all
of them at once.  For some features the score may only fall as the feature rises, so more symbols or more repeated
lines never make a text look better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.blocks import IS_SPACE, Block, hash_spans, mix, span_sums, spans, text_blocks, window_hashes, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TRAINING_ROWS = 20_000
KEPT_OF_GOOD = 0.998

#: Features, and -1 where the score may only fall as the feature rises.
FEATURES = {
    "n_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "capitals": 0, "digits": 0, "shouts": -1, "line_words": 0,
}
STATISTICS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
}


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SYMBOLS = _flags(b"#*$%&|<>")
CAPITALS = _flags(bytes(range(ord("A"), ord("Z") + 1)))
DIGITS = _flags(b"0123456789")
SHOUTS = _flags(b"!?")
CONTINUES = _flags(bytes(range(0x80, 0xC0)))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first in sorted order."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    ranked = keys[order]
    same[1:-1] = ranked[1:] == ranked[:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return any_, later


def statistics(block: Block) -> dict[str, np.ndarray]:
    """Counts per text of a block, and the features that the trees read."""
    data, n = block.data, len(block.offsets) - 1
    starts, ends, first = words(block)
    in_row = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = hash_spans(data, starts, ends)
    own = mix(hashes + in_row)

    covered = np.zeros(len(starts), bool)
    if len(starts) >= 3:
        inside = in_row[2:] == in_row[:-2]
        at = np.flatnonzero(inside)
        at = at[_repeats(mix(window_hashes(hashes, 3)[inside] + in_row[at]))[0]]
        for k in range(3):
            covered[at + k] = True

    line_starts, line_ends, line_first = spans(data != ord("\n"), block.offsets)
    line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    spoken = line_words > 0
    line_row = np.repeat(np.arange(n, dtype=np.uint64), np.diff(line_first))[spoken]
    again = _repeats(mix(hash_spans(data, line_starts[spoken], line_ends[spoken]) + line_row * np.uint64(0x9E3779B97F4A7C15)))[1]

    out = {
        "n_words": np.diff(first),
        "word_chars": block.sums(~IS_SPACE[data] & ~CONTINUES[data]),
        "n_symbols": block.sums(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[again].astype(np.int64), minlength=n),
        "n_repeat_words": span_sums(covered, first),
    }
    lines = np.maximum(np.bincount(line_row.astype(np.int64), minlength=n), 1)
    n_words, chars = np.maximum(out["n_words"], 1), np.maximum(out["word_chars"], 1)
    out["features"] = np.column_stack([
        out["n_words"], out["word_chars"] / n_words, out["n_symbols"] / n_words, out["n_dup_lines"] / lines,
        out["n_repeat_words"] / n_words, span_sums(~_repeats(own)[1], first) / n_words, block.sums(CAPITALS[data]) / chars,
        block.sums(DIGITS[data]) / chars, block.sums(SHOUTS[data]) / n_words, out["n_words"] / lines,
    ])
    return out


@dataclass
class Trees:
    """Complete binary trees, one row of nodes each: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    start: float
    least: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of good quality."""
        total = np.full(len(features), self.start)
        rows = np.arange(len(features))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node]
        return total


def train(features: np.ndarray, good: np.ndarray, signs: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
          bins: int = 64, smooth: float = 2.0) -> Trees:
    """Boost trees on the logistic loss; ``signs`` gives each feature's constraint (-1, 0 or 1).

    A split on a constrained feature must order its two values the right way, and both sides stay beyond their middle
    from then on, so the order holds for whole trees and for their sum.
    """
    n_nodes = 2 ** (depth + 1) - 1
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = [np.searchsorted(e, column, "left") for e, column in zip(edges, features.T, strict=True)]
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((trees, n_nodes), np.int64), np.full((trees, n_nodes), np.inf), np.zeros((trees, n_nodes)), depth,
                float(np.log(share / (1 - share))))
    score = np.full(len(features), out.start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = good - chance, chance * (1 - chance)
        node = np.zeros(len(features), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        out.value[t, 0] = slope.sum() / (bend.sum() + smooth)
        for i in range(2**depth - 1):
            low, high = bounds[i]
            rows = np.flatnonzero(node == i)
            best = (1e-6, 0, np.inf, out.value[t, i], out.value[t, i])
            for f, e in enumerate(edges if len(rows) > 20 else []):
                g = np.cumsum(np.bincount(binned[f][rows], slope[rows], len(e) + 1))
                h = np.cumsum(np.bincount(binned[f][rows], bend[rows], len(e) + 1))
                left = np.clip(g[:-1] / (h[:-1] + smooth), low, high)
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + smooth), low, high)
                gain = (g[:-1] * left - (h[:-1] + smooth) * left**2 / 2 + (g[-1] - g[:-1]) * right
                        - (h[-1] - h[:-1] + smooth) * right**2 / 2)
                gain -= g[-1] * out.value[t, i] - (h[-1] + smooth) * out.value[t, i] ** 2 / 2
                gain[signs[f] * (right - left) < 0] = -np.inf
                if len(gain) and (k := int(np.argmax(gain))) >= 0 and gain[k] > best[0]:
                    best = (gain[k], f, e[k], left[k], right[k])
            _, f, threshold, left, right = best
            out.feature[t, i], out.threshold[t, i] = f, threshold
            out.value[t, 2 * i + 1], out.value[t, 2 * i + 2] = left, right
            middle = (left + right) / 2
            bounds[2 * i + 1] = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else (low, high)
            bounds[2 * i + 2] = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else (low, high)
            node[rows] = 2 * i + 1 + (features[rows, f] > threshold)
        out.value[t] *= rate
        score += out.value[t, node]
    return out


def fit_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees | None:
    """Train on at most ``training_rows`` labelled documents, chosen by a hash of their id.

    The least score to keep a text is set so that nearly all good training documents (``KEPT_OF_GOOD``) pass.  With no
    labelled document of either class there is nothing to learn, and the result is None.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    # At most ``training_rows`` pairs of numbers, so this side is small whatever the size of the corpus.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = statistics(block)["features"]
                quality = batch.column("_quality").slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([quality.cast(pa.int32()), *map(pa.array, found.T.astype(float))], ["quality", *FEATURES])

    schema = "quality int, " + ", ".join(f"{name} double" for name in FEATURES)
    # Sorted, so that the sums in training, and with them the trees, come out alike in every run.
    table = rows.mapInArrow(measure, schema).toPandas().sort_values(["quality", *FEATURES])
    good = table.pop("quality").to_numpy().astype(float)
    if len(good) == 0 or good.min() == good.max():
        return None
    features = table.to_numpy()
    model = train(features, good, np.array(list(FEATURES.values())))
    model.least = min(0.0, float(np.quantile(model.score(features)[good == 1], 1 - KEPT_OF_GOOD)))
    return model


def judge_quality(documents: DataFrame, model: Trees | None, keep: list[str], only_kept: bool = False) -> DataFrame:
    """Add statistics, ``base_failed`` and ``kept`` to the columns ``keep`` of the documents.

    A null text counts as empty and fails the fixed rules.  Without a model the fixed rules alone decide.  With
    ``only_kept`` refused documents are left out, and no column is added.
    """
    fields = {name: documents.schema[name] for name in keep}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(batch.num_columns - 1)):
                found = statistics(block)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                kept = ~failed
                if model is not None:
                    kept &= model.score(found["features"]) >= model.least
                rows = pa.RecordBatch.from_arrays(batch.columns[:-1], names).slice(block.first, block.last - block.first)
                if only_kept:
                    yield rows.filter(pa.array(kept))
                else:
                    added = [pa.array(found[name], kind) for name, kind in STATISTICS.items()]
                    yield pa.RecordBatch.from_arrays([*rows.columns, *added, pa.array(failed), pa.array(kept)], [*names, *STATISTICS, "base_failed", "kept"])

    names = list(fields)
    schema = ", ".join(f"`{name}` {field.dataType.simpleString()}" for name, field in fields.items())
    if not only_kept:
        schema += "".join(f", {name} long" for name in STATISTICS) + ", base_failed boolean, kept boolean"
    return documents.select(*[F.col(f"`{name}`") for name in keep], F.col("text").alias("_judged_text")).mapInArrow(judge, schema)
