"""Token ids of texts, a batch at a time.

Common words make up most of a text, so each distinct unit of a batch, a stretch
of text that the tokenizer always treats by itself, is encoded once; the ids of
the texts are then gathered in Arrow.  The units and ids of recent batches are
kept in flat arrays of limited size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.common import slices

ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers
CALL_BYTES = 1 << 18  # text that the library is given at once; it needs some hundred bytes for each token
KEPT_BYTES = 1 << 25  # size of the units and ids kept for later batches


class Encoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            form = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before = form["pre_tokenizer"] or {}
        steps = before.get("pretokenizers", [before])
        # Either white space only separates words, or a word takes the space before it along.
        self.drops_space = any(s.get("type") == "Split" and s["behavior"] == "Removed" and s["invert"] for s in steps)
        self.joins_space = form["normalizer"] is None and before.get("use_regex") is True and not before["add_prefix_space"]
        plain = [token for token in form["added_tokens"] if not (token["lstrip"] or token["rstrip"] or token["single_word"])]
        self.special = [token["content"] for token in form["added_tokens"]]
        # A special string splits a text before anything else is done, so it can stand between units.
        self.between = (plain[-1]["content"], plain[-1]["id"]) if len(plain) == len(self.special) > 0 else None
        self.units, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def each(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, from the library."""
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(one.ids, np.uint32) for one in found], pa.list_(pa.uint32()))

    def together(self, units: pa.Array) -> pa.ListArray:
        """The same for many short texts without special strings, in few calls."""
        string, mark = self.between
        parts, lengths = [], []
        for part in slices(units, CALL_BYTES):
            ids = np.array(self.tokenizer.encode_batch_fast([string.join(units[part].to_pylist())], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(ids == mark)
            lengths.append(np.diff(marks, prepend=-1, append=len(ids)) - 1)
            parts.append(np.delete(ids, marks))
        ends = np.cumsum(np.concatenate([[0], *lengths]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint32), *parts])))

    def look_up(self, units: pa.Array) -> pa.ListArray:
        """The ids of distinct units; those not met lately are encoded."""
        place = pc.index_in(units, value_set=self.units)
        new = units.filter(place.is_null())
        place = place.to_numpy(zero_copy_only=False).copy()
        place[np.isnan(place)] = np.arange(len(self.units), len(self.units) + len(new))
        known = pa.concat_arrays([self.ids, self.learn(new)])
        ids = known.take(pa.array(place.astype(np.int32)))
        self.units, self.ids = pa.concat_arrays([self.units, new]), known
        if self.units.nbytes + self.ids.nbytes > KEPT_BYTES:
            self.units, self.ids = (units, ids) if units.nbytes + ids.nbytes <= KEPT_BYTES else (units[:0], ids[:0])
        return ids

    def learn(self, units: pa.Array) -> pa.ListArray:
        """The ids of each unit, from the library."""
        if self.between is None:
            return self.each(units)
        special = pc.match_substring(units, self.special[0])
        for string in self.special[1:]:
            special = pc.or_(special, pc.match_substring(units, string))
        usual = pc.invert(special)
        found = pa.chunked_array([self.together(units.filter(usual)), self.each(units.filter(special))]).combine_chunks()
        order = np.argsort(special.to_numpy(zero_copy_only=False), kind="stable")
        return found.take(pa.array(np.argsort(order)))

    def by_units(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of each text put together from its units, and which texts that may be wrong for."""
        split = pc.ascii_split_whitespace(texts) if self.drops_space else pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        place, units = words.indices.to_numpy(), words.dictionary
        doubtful = np.zeros(len(texts), bool)
        if self.joins_space:
            # Two units belong together where white space before a space goes on behind it.
            blank = pc.equal(units, "")
            ends = pc.or_(blank, pc.match_substring_regex(units, r"[\s\v\x1c-\x1f\x85\p{Z}]$")).to_numpy(zero_copy_only=False)[place]
            begins = pc.or_(blank, pc.match_substring_regex(units, r"^[\s\v\x1c-\x1f\x85\p{Z}]")).to_numpy(zero_copy_only=False)[place]
            first = np.zeros(len(place), bool)
            first[starts[:-1]] = True
            open_start = first & blank.to_numpy(zero_copy_only=False)[place]
            torn = np.append(ends[:-1] & ~open_start[:-1] & begins[1:] & ~first[1:], False)
            doubtful = np.add.reduceat(torn, starts[:-1]) > 0 if len(texts) else doubtful
            opening = split.values.take(pa.array(starts[:-1])).dictionary_encode()  # no space before it
            place = place.copy()
            place[starts[:-1]] = opening.indices.to_numpy() + len(units)
            units = pa.concat_arrays([pc.binary_join_element_wise("", units, " "), opening.dictionary])
        ids = self.look_up(units).take(pa.array(place))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(starts)), ids.values), doubtful

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not (self.drops_space or self.joins_space):
            found, doubtful = None, np.ones(len(texts), bool)
        else:
            found, doubtful = self.by_units(texts)
        whole = iter(self.each(texts.filter(pa.array(doubtful))))
        offsets, values = (found.offsets.to_numpy(), found.values.to_numpy().astype("<u4", copy=False)) if found else (None, None)
        for at, doubt in enumerate(doubtful):
            yield (next(whole).values.to_numpy().astype("<u4") if doubt else values[offsets[at]:offsets[at + 1]]).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept by the Python worker for its next tasks."""
    return Encoder(path)


def encode_all(path: str, texts: pa.Array) -> Iterator[bytes]:
    """The ids of each text of an Arrow column, as bytes; null counts as empty."""
    texts = pc.fill_null(texts, "")
    for part in slices(texts, 1 << 25):
        yield from encoder(path).encode(texts[part])
