"""License mentions, notices and whole license texts in documents.

A mention is a fixed phrase.  Notices and texts are described by templates, in which some wording is optional and some may be
replaced.  Each template becomes an automaton over words: a transition reads a run of mandatory words, skips an optional
region, or passes over replaced words that fit the region's pattern.  A text matches where the automaton gets to its end, so
all mandatory wording has to be there exactly.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.license_templates import TEMPLATES
from urbancarbon.llm.terms import pieces, word_table

WORDS = word_table((string.digits + string.ascii_lowercase).encode())
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;.*?)>>", re.DOTALL)
FIELD = re.compile(r';(\w+)="(.*?)"', re.DOTALL)
#: Characters that a replaced region may span where its pattern names no upper bound.
LONGEST_REGION = 5000


def plain_words(text: bytes) -> bytes:
    """Lower-case words of digits, letters and non-ASCII characters, each between two single blanks."""
    words = b" ".join(b" ".join(found) for found in (piece.split() for piece in pieces(text, WORDS)) if found)
    return b" " + words + b" " if words else b" "


class Template:
    """An automaton over words, from template markup.

    States are numbered; a state reads words, or passes over a region, and goes on to the next, or it may also jump ahead.
    Regions before the first mandatory words accept whatever is there, so a match begins at these words.
    """

    def __init__(self, markup: str):
        self.read: list[bytes | tuple[re.Pattern, int] | None] = []
        self.jumps: dict[int, int] = {}
        opened: list[int] = []
        for at, piece in enumerate(MARKUP.split(markup)):
            if at % 2 == 0:
                words = plain_words(piece.encode())
                if words != b" ":
                    self.read.append(words)
            elif piece == "beginOptional":
                opened.append(len(self.read))
                self.read.append(None)
            elif piece == "endOptional":
                self.jumps[opened.pop()] = len(self.read)
            else:
                pattern = dict(FIELD.findall(piece))["match"]
                bound = re.search(r"\{\d*,(\d+)\}$", pattern)
                self.read.append((re.compile(pattern, re.IGNORECASE | re.DOTALL), int(bound[1]) if bound else LONGEST_REGION))
        if opened:
            raise ValueError("an optional region is not closed")
        self.start = 0
        while self.start < len(self.read) and not isinstance(self.read[self.start], bytes):
            self.start = self.jumps.get(self.start, self.start + 1)
        if self.start == len(self.read):
            raise ValueError("a template needs words outside its regions")
        self.first = self.read[self.start]

    def end(self, text: bytes, begin: int) -> int:
        """Where the longest match from the blank at ``begin`` ends, or -1."""
        longest, seen, open_ = -1, set(), [(self.start, begin)]
        while open_:
            state, at = here = open_.pop()
            if here in seen:
                continue
            seen.add(here)
            if state == len(self.read):
                longest = max(longest, at)
                continue
            step = self.read[state]
            if step is None:
                open_ += [(state + 1, at), (self.jumps[state], at)]
            elif isinstance(step, bytes):
                if text.startswith(step, at):
                    open_.append((state + 1, at + len(step) - 1))
            else:
                pattern, bound = step
                to = at
                while to >= 0 and to - at - 1 <= 4 * bound:  # a character has four bytes at most
                    if pattern.fullmatch(text[at + 1 : to].decode()):
                        open_.append((state + 1, to))
                    to = text.find(b" ", to + 1)
        return longest


def places(text: bytes, words: bytes) -> Iterator[int]:
    at = text.find(words)
    while at >= 0:
        yield at
        at = text.find(words, at + 1)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Per document: n_words, every license wording ``found``, and n_found, how many words lie in any of it.

    Each item of ``found`` has a label, its first word (from 0), its length in words, and whether a template matched rather
    than a phrase.  Items come in the order of the text.  Null and empty texts have no words.  Repeated rows each give a row.
    Columns other than doc_id and text play no part.  Texts are read whole, however long.
    """
    names = ["doc_id", "n_words", "found", "n_found"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wording = [(plain_words(phrase.encode()), label) for phrase, label in phrases.items()]
        automata = [(Template(markup), label) for label, markup in templates.items()]
        for batch in batches:
            counts, found, covered = [], [], []
            for value in batch.column("text"):
                text = plain_words(value.as_py())
                hits = [(at, at + len(words) - 1, label, False) for words, label in wording for at in places(text, words)]
                ends = ((at, template.end(text, at), label) for template, label in automata for at in places(text, template.first))
                hits = sorted(hits + [(at, end, label, True) for at, end, label in ends if end >= 0])
                counts.append(text.count(b" ") - 1)
                inside = np.zeros(0, bool)
                if hits:
                    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
                    hits = [(int(a), int(b), label, template) for (_, _, label, template), (a, b) in zip(hits, np.searchsorted(blanks, [hit[:2] for hit in hits]), strict=True)]
                    inside = np.zeros(counts[-1], bool)
                    for a, b, _, _ in hits:
                        inside[a:b] = True
                covered.append(int(inside.sum()))
                found.append([{"label": label, "start": a, "length": b - a, "template": template} for a, b, label, template in hits])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind), pa.array(covered, pa.int64())], names)

    kind = pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "length": pa.int64(), "template": pa.bool_()}))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    of = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {of}, n_words long, found array<struct<label: string, start: long, length: long, template: boolean>>, n_found long")


def license_labels(documents: DataFrame) -> DataFrame:
    """Per document: its phrases' number, first and last place and labels, all labels, and the share of its words that is license wording."""
    phrases = F.filter("found", lambda hit: ~hit.template)
    starts = F.transform(phrases, lambda hit: hit.start)
    score = F.when(F.col("n_words") > 0, F.col("n_found") / F.col("n_words")).otherwise(0.0)

    def listed(hits):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(hits, lambda hit: hit.label))))

    return scan_licenses(documents).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(phrases).alias("base_labels"), listed(F.col("found")).alias("labels"), score.alias("score"))
