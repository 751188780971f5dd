"""Token ids of whole texts for BPE vocabularies with word ends.

Such vocabularies are case-insensitive and drop white space: a text becomes
runs of letters, single digits and runs of marks, and the last symbol of each
carries the word-end suffix.  The distinct words of a batch are encoded
together by replaying the merges.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillroll.llm.merge_replay import MergeReplay, joined
from tillroll.llm.token_counts import load_tokenizer
from tillroll.llm.units import Remembered, blocks, cut_units


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordBpe:
    """The encoder of a ``tokenizers`` JSON file with lower-casing, word split and word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.replay = MergeReplay(merges, np.array([vocab[a + b] for a, b in pairs], np.int32))
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        self.tokenizer = load_tokenizer(path)
        self.known = Remembered(self.encode_units)

    def words(self, unit: str) -> list[str]:
        if not unit.isascii():  # a capital sigma becomes the same letter in any place
            unit = unicodedata.normalize("NFC", unit).replace("Σ", "σ")
        return self.pattern.findall(unit.lower())

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        spelled = pc.cast(words, pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(spelled), np.uint8)
        sizes = np.array([len(w) for w in spelled])
        symbols, ends = self.inner[data], np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        return self.replay.replay(symbols, sizes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text without added special tokens; a null text has none.

        Where a text spells out a special token, the tokenizer itself encodes
        that stretch.
        """
        return pa.concat_arrays([self.encode_block(b) for b in blocks(texts)] or [pa.array([], pa.list_(pa.int32()))])

    def encode_block(self, texts: pa.StringArray) -> pa.ListArray:
        units = cut_units(texts, b".,;:!?")
        if not len(units.keys):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        return joined(pc.take(self.known.of(units), pa.array(units.codes)), units.bounds)

    def encode_units(self, units: pa.Array) -> pa.ListArray:
        bare = pc.ascii_lower(pc.ascii_trim_whitespace(units))
        plain = pc.and_(pc.string_is_ascii(bare), pc.utf8_is_alpha(bare))  # one word each, for most units
        others = pc.filter(units, pc.invert(plain)).to_pylist()
        special = [i for i, u in enumerate(others) if "<" in u and self.added.search(u)]
        found = [self.words(u) for u in others]
        for i in special:
            found[i] = []

        singles = pc.filter(bare, plain)
        coded = pa.concat_arrays([singles, pa.array([w for ws in found for w in ws], pa.string())]).dictionary_encode()
        per_word = pc.take(self.encode_words(coded.dictionary), coded.indices)
        ends = np.concatenate([np.arange(len(singles) + 1), len(singles) + np.cumsum([len(ws) for ws in found], dtype=int)])
        per_unit = joined(per_word, ends)
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        if special:
            ids = [self.tokenizer.encode(others[i], add_special_tokens=False).ids for i in special]
            per_unit = pa.concat_arrays([per_unit, pa.array(ids, pa.list_(pa.int32()))])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place[order[len(singles) + np.array(special, int)]] = len(order) + np.arange(len(special))
        return pc.take(per_unit, pa.array(place))


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    return WordBpe(path)
