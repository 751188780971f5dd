"""Licence notices in texts, found by a classifier of lines and runs of lines.

A logistic regression over hashed words and word pairs tells licence families
apart and from other prose.  It learns from variants of known notices, from
paragraphs of the corpus and from sentences that only mention a licence.  A
prediction holds only if the paragraph has enough words of a notice of that
family and every name in it; otherwise the licence is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.drawing import draw
from tillroll.llm.licence_notices import MENTIONS, NAMES, NOTICES
from tillroll.llm.units import blocks, cut_units

BUCKETS = 1 << 16
OTHER = "none"
UNKNOWN = "unknown"
FILLERS = "the a of this that file code text project work see for more is and under copyright notice all use".split()
#: Ways to speak of a licence without naming a known one.
UNNAMED = [
    "Licensed under the {} License.",
    "This work is licensed under the terms of the {} Public License, version {}.",
    "Released under the {} license agreement.",
    "Use is subject to the {} licence terms.",
]
GRANTED = regex.compile(
    r"licen[cs]ed|released|available|distributed|governed|dedicated|published|subject to|terms of|permi|rights reserved|redistribut"
    r"|^\W*(?:\w+\W+){0,4}licen[cs]e\W*$",
    regex.IGNORECASE,
)
DENIED = regex.compile(
    r"(?:\b(?:not|never|no longer|neither)|n['’]t)\s+(?:\w+\s+){0,2}(?:licen[cs]ed|released|available|distributed|covered|under)\b",
    regex.IGNORECASE,
)


def paragraph_features(paragraphs: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and then of the neighbouring pairs of each paragraph, and the paragraph of each.

    The third array has the bucket of the pair that joins each paragraph to the next one.
    """
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(paragraphs), " ")  # each word then starts with a space
    units = cut_units(spaced, b".,;:!?")
    words = units.keys.view(np.uint64)[units.codes]
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] if len(words) else words
    inner = np.ones(len(words), bool)
    inner[units.bounds[1:][np.diff(units.bounds) > 0] - 1] = False  # a paragraph's last word starts no pair
    at = np.flatnonzero(inner)
    both = np.concatenate([words, pairs[at]]) >> np.uint64(48)
    text = np.repeat(np.arange(len(paragraphs)), np.diff(units.bounds))
    joints = (pairs[units.bounds[1:-1] - 1] >> np.uint64(48)).astype(np.int64)
    return both.astype(np.int64), np.concatenate([text, text[at]]), joints


@dataclass
class LicenceModel:
    families: list[str]  # OTHER comes first, then UNKNOWN
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def sums(self, buckets: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Summed weights and number of the features of each text."""
        return np.column_stack([np.bincount(text, w[buckets], n) for w in self.weights]), np.bincount(text, minlength=n)

    def raw(self, sums: np.ndarray, size: np.ndarray) -> np.ndarray:
        return sums / np.sqrt(np.maximum(size, 1))[:, None] + self.bias

    def chances(self, sums: np.ndarray, size: np.ndarray) -> np.ndarray:
        raw = self.raw(sums, size) / self.temperature
        chance = np.exp(raw - raw.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def variants(rng: np.random.Generator, each: int) -> tuple[list[str], list[str]]:
    """Notices with words left out and put in, with their family, and notices of invented licences."""
    texts, families = [], []
    for family, notices in NOTICES.items():
        for i in range(each):
            words = notices[i % len(notices)].split()
            kept = [w for w in words if rng.random() > 0.08 * (i >= len(notices))]
            for _ in range(rng.integers(0, 4) if i >= len(notices) else 0):
                kept.insert(int(rng.choice([0, len(kept)])), str(rng.choice(FILLERS)))
            texts.append(" ".join(kept))
            families.append(family)
    for i in range(2 * each):
        name = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(3, 9))) for _ in range(2)]
        texts.append(UNNAMED[i % len(UNNAMED)].format(*name))
        families.append(UNKNOWN)
    return texts, families


def fit(prose: list[str], each: int = 60, epochs: int = 60) -> LicenceModel:
    """Learn from notices and ``prose``; a second set of variants calibrates the probabilities."""
    rng = np.random.default_rng(13)
    names = [OTHER, UNKNOWN, *NOTICES]
    texts, families = variants(rng, each)
    known = ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), 6)) for _ in range(each)] + ["MIT", "GNU", "Apache", "BSD"]
    prose = prose + [mention.format(name) for mention in MENTIONS for name in rng.choice(known, 8)]
    texts, labels = texts + prose, np.array([names.index(f) for f in families] + [0] * len(prose))
    model = LicenceModel(names, np.zeros((len(names), BUCKETS)), np.zeros(len(names)))
    buckets, text, _ = paragraph_features(pa.array(texts, pa.string()))
    value = 1 / np.sqrt(np.maximum(np.bincount(text, minlength=len(texts)), 1))[text]
    truth = (labels[:, None] == np.arange(len(names))).astype(float)
    weight = 1 / np.bincount(labels, minlength=len(names))[labels]  # classes count alike
    weight /= weight.sum()
    seen = np.full_like(model.weights, 1e-8)
    for _ in range(epochs):
        raw = model.raw(*model.sums(buckets, text, len(texts)))
        chance = np.exp(raw - raw.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - truth) * weight[:, None]
        slope = np.stack([np.bincount(buckets, e[text] * value, BUCKETS) for e in error.T])
        seen += np.square(slope)
        model.weights -= 0.5 * slope / np.sqrt(seen)
        model.bias -= error.sum(0)
    fresh, families = variants(rng, each)
    wanted = np.array([names.index(f) for f in families])
    sums = model.sums(*paragraph_features(pa.array(fresh))[:2], len(fresh))

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.chances(*sums)[np.arange(len(fresh)), wanted] + 1e-12).mean()

    model.temperature = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    model.bias[0] += 3 * model.temperature  # in texts, notices are far rarer than here
    return model


def word_set(text: str) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


_NOTICE_WORDS = {family: [word_set(n) for n in notices] for family, notices in NOTICES.items()}
_MOST_WORDS = max(len(n.split()) for notices in NOTICES.values() for n in notices)
_CANDIDATES = 4


def template_share(words: set[str], family: str) -> tuple[int, float]:
    """How many names and which share of its words the ``words`` have of the notice of ``family`` that suits them best.

    A notice whose names are not all there doesn't count.
    """
    fitting = [notice for notice in _NOTICE_WORDS[family] if notice & NAMES <= words]
    return max(((len(notice & NAMES), len(words & notice) / len(notice)) for notice in fitting), default=(0, 0.0))


def confirmed(paragraph: str, chance: np.ndarray, families: list[str], least_share: float) -> tuple[str, float]:
    """The family among the likeliest ones with a notice like ``paragraph``, and the share of its words there.

    More names decide first, as the name of one licence may be part of another's, and then the likelihood.
    """
    words, found = word_set(paragraph), []
    for i in np.argsort(-chance, kind="stable")[:_CANDIDATES].tolist():
        names, share = template_share(words, families[i])
        if share >= least_share:
            found.append((names, chance[i], families[i], share))
    return max(found)[2:] if found else (UNKNOWN, 0.0)


def line_runs(lines: pa.StringArray, owner: np.ndarray, model: LicenceModel) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of 1, 2, 3 ... neighbouring lines of a text: their length, first lines and chances.

    A run ends before a line without a word and after the end of a sentence.
    It grows while the lines between its first and last one could be part of
    the longest notice, however short they are.
    """
    if not len(lines):
        return
    buckets, text, joints = paragraph_features(lines)
    sums, size = model.sums(buckets, text, len(lines))
    yield 1, np.arange(len(lines)), model.chances(sums, size)
    worded = pc.match_substring_regex(lines, r"[\pL\pN]").to_numpy(zero_copy_only=False)
    ended = pc.match_substring_regex(lines, r"[.!?][\s*/#]*$").to_numpy(zero_copy_only=False)
    goes_on = np.append((owner[1:] == owner[:-1]) & worded[1:] & worded[:-1] & ~ended[:-1], False)
    words = pc.count_substring_regex(lines, r"[\pL\pN]\S*").to_numpy()
    first, total, n = np.arange(len(lines)), sums, size
    between, length = np.zeros(len(lines), np.int64), 1
    while True:
        last = first + length - 1
        if length > 1:
            between = between + words[last]
        longer = goes_on[last] & (between < _MOST_WORDS)
        first, last, between = first[longer], last[longer], between[longer]
        if not len(first):
            return
        total = total[longer] + model.weights[:, joints[last]].T + sums[last + 1]
        n, length = n[longer] + 1 + size[last + 1], length + 1
        yield length, first, model.chances(total, n)


def train(docs: DataFrame, most_paragraphs: int = 4000) -> LicenceModel:
    """Fit a model, with up to ``most_paragraphs`` paragraphs of ``docs`` that speak of no licence as prose."""
    drawn = draw(docs.filter("text is not null").select("doc_id", "text"), most_paragraphs // 4, "doc_id")
    lines = drawn.select(F.explode(F.split("text", "\n")).alias("line")).filter(
        ~F.lower("line").rlike("licen[cs]|copyright|rights reserved|public domain|redistribut|creative commons")
    )
    return fit([r.line for r in lines.orderBy(F.xxhash64("line")).limit(most_paragraphs).collect()])


def scan_licences(docs: DataFrame, model: LicenceModel, least_share: float = 0.6) -> DataFrame:
    """Licence notices in all lines of ``docs``, one row each; a notice may be wrapped over several lines.

    Returns ``doc_id``, ``paragraph`` (the number of its first line, from 0), ``licence``,
    ``probability`` that it is a notice, ``template_share`` and the ``notice``
    itself.  ``licence`` is ``unknown`` if the paragraph grants something but has
    under ``least_share`` of the words, or not all names, of the notices of the
    likeliest families; ``template_share`` is then 0.  Sentences that deny a
    licence or only mention one are no notices.
    Documents without notices, among them null and empty texts, give no rows;
    repeated rows are reported as often as they occur.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch["text"], 4_000_000):
                ids = batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                lists = pc.split_pattern(texts, "\n")
                paragraphs, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
                found = []
                for length, first, chance in line_runs(paragraphs, owner, model):
                    for k in np.flatnonzero(chance[:, 0] < 0.5).tolist():
                        i = int(first[k])
                        notice = "\n".join(paragraphs.slice(i, length).to_pylist())
                        if DENIED.search(notice):
                            continue
                        licence, share = confirmed(notice, chance[k, 2:], model.families[2:], least_share)
                        sure = licence != UNKNOWN
                        if sure or length == 1 and GRANTED.search(notice):
                            # A line that is a notice by itself comes first, then what has most of one.
                            order = (not sure, length > 1 or share < 0.8, -share, length, i)
                            found.append((order, licence, float(1 - chance[k, 0]), share, notice))
                rows, taken = [], np.zeros(len(paragraphs), bool)
                for (*_, length, i), *values in sorted(found):
                    if not taken[i : i + length].any():
                        taken[i : i + length] = True
                        number = i - int(np.searchsorted(owner, owner[i]))
                        rows.append((ids[int(owner[i])].as_py(), number, *values))
                columns = list(zip(*rows, strict=True)) or [[]] * 6
                kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "paragraph", "licence", "probability", "template_share", "notice"],
                )

    found = "doc_id bigint, paragraph int, licence string, probability double, template_share double, notice string"
    return docs.select("doc_id", "text").mapInArrow(scan, found)
