"""Byte-level BPE as a stream: ids leave as soon as no later byte can change them.

Whether a token stays as it is can depend on what follows: its last part may be
merged to the right first, unless that neighbour is itself taken by the next one,
and so on. Each step of such a chain is an earlier merge than the one before, so
the chain ends, and its longest length in bytes follows from the merge list
(``sufficient_lookahead``). The encoder holds that many bytes and a window, however
long a part of the text is. The decoder is a state machine over bytes, which keeps
at most the start of one character.

Texts of usual length are encoded some million characters at a time, so that each of their
words is merged once; a longer text goes through the encoder on its own, stretch by stretch.

A null text is an empty one and has no ids; null ids stay null. Ids are 32-bit
unsigned and little-endian, in one binary value per row. Rows are independent, so
repeated rows, other columns and empty tables need no care.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, functions as F

from amity.llm.token_files import BYTE_LEVEL_SPLIT

#: Parts of texts remembered per worker, and characters split at once; only a matter of memory.
REMEMBERED = 300_000
STRETCH = 1 << 16
#: A space after another character always starts a new part.
SAFE_CUT = regex.compile(r"\S(?= )")
#: Characters of texts encoded together, and bytes of the longest word merged with others.
TOGETHER, SHORT = 1 << 22, 32
#: Where texts are cut beside spaces, and how: marks that follow white space go again, as no part may end
#: there; further marks stand between a letter and a sign, and between the end of a line and a letter.
CUTS = [(r"([\s\x0B\x1C-\x1F\x{85}\p{Z}])\x00", r"\1"), (r"(\p{L})([!-&(-/:;=?@])", "\\1\0\\2"),
        (r"([\p{L}\p{P}]\n)(\p{L})", "\\1\0\\2")]


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """Bytes after a token that decide whether it stays, for merges ``(left, right, whole)`` in order.

    ``sizes`` has the bytes of each token. ``reach`` is what decides it so far: the
    right part must not be merged away before the token is made, and no neighbour
    may form, and stay long enough, to be merged to it.
    """
    reach = [0] * len(sizes)
    for left, right, whole in merges:
        reach[left] = max(reach[left], sizes[right] + reach[right])
        reach[whole] = max(reach[whole], reach[right])
    return max(reach, default=0)


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer, from its JSON definition."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, split = parsed["model"], parsed.get("pre_tokenizer") or {}
        added = parsed.get("added_tokens") or []
        if (model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges") or parsed.get("normalizer")
                or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("not a plain byte-level BPE tokenizer")
        ids, letters = model["vocab"], letter_bytes()
        self.special = {t["content"]: t["id"] for t in added}
        #: The bytes of each id; none for ids that are not used.
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in (ids | self.special).items():
            own = [letters.get(c) for c in token]
            self.token_bytes[i] = token.encode() if None in own else bytes(own)
        self.byte_ids = [ids[c] for c, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.wholes = [whole for _, _, whole in merges]
        #: For each id, the place in the list of its merge with each id after it; then the same for pairs of bytes.
        self.ranks: list[dict[int, int]] = [{} for _ in self.token_bytes]
        for rank, (left, right, _) in enumerate(merges):
            self.ranks[left][right] = rank
        self.byte_ranks = [self.ranks[a].get(b, len(merges)) for a in self.byte_ids for b in self.byte_ids]
        #: The same once more for arrays: the pairs as sorted numbers with their places, and the tables of bytes.
        codes = np.array([left << 32 | right for left, right, _ in merges] + [1 << 62])
        self.pair_ranks = np.argsort(codes)
        self.pairs = codes[self.pair_ranks]
        self.tables = np.array(self.byte_ids), np.array(self.byte_ranks), np.array([*self.wholes, 0])
        made = set(self.byte_ids)
        for left, right, whole in merges:
            if left not in made or right not in made:
                raise ValueError("a merge uses a token that no earlier merge makes")
            made.add(whole)
        self.lookahead = sufficient_lookahead(merges, [len(b) for b in self.token_bytes])

    def merged(self, data: bytes) -> list[int]:
        """The ids of ``data`` as a part of its own: the earliest merge first, from the left."""
        ids, never, after, wholes = [self.byte_ids[b] for b in data], len(self.wholes), self.ranks, self.wholes
        ranks = [self.byte_ranks[a << 8 | b] for a, b in zip(data, data[1:])]
        while ranks and (best := min(ranks)) != never:
            at = ranks.index(best)
            ids[at] = whole = wholes[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = after[ids[at - 1]].get(whole, never)
            if at < len(ranks):
                ranks[at] = after[whole].get(ids[at + 1], never)
        return ids

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in the list of the merge of each pair of ids; the length of the list where there is none."""
        pairs = left << 32 | right
        place = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[place] == pairs, self.pair_ranks[place], len(self.wholes))

    def merged_together(self, parts: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
        """The place of each of ``parts``, which are equally long, and its ids as ``merged`` gives them.

        Every part still open makes one merge at a time, so those stay equally long.
        """
        byte_ids, byte_ranks, wholes = self.tables
        data = np.frombuffer(b"".join(parts), np.uint8).reshape(len(parts), -1).astype(np.int64)
        part, ids, ranks = np.arange(len(parts)), byte_ids[data], byte_ranks[data[:, :-1] << 8 | data[:, 1:]]
        while len(part):
            best = ranks.min(axis=1, initial=len(wholes) - 1)
            done = best == len(wholes) - 1
            size, packed = 4 * ids.shape[1], ids[done].astype("<u4").tobytes()
            yield from zip(part[done].tolist(), (packed[i:i + size] for i in range(0, len(packed), size)))
            part, ids, ranks, best = (own[~done] for own in (part, ids, ranks, best))
            if len(part):
                row, at, whole = np.arange(len(part)), ranks.argmin(axis=1), wholes[best]
                ids[row, at] = whole
                ids = ids[np.arange(ids.shape[1]) != at[:, None] + 1].reshape(len(part), -1)
                ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(part), -1)
                before, after = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
                ranks[before, at[before] - 1] = self.rank(ids[before, at[before] - 1], whole[before])
                ranks[after, at[after]] = self.rank(whole[after], ids[after, at[after] + 1])


class Transducer:
    """Turns the bytes of one part of a text into ids, holding a bounded number of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.held = vocabulary, b""

    def feed(self, data: bytes, last: bool = False) -> list[int]:
        """The further ids that are certain once ``data`` is known; all of them after the ``last`` bytes."""
        self.held += data
        if last:
            data, self.held = self.held, b""
            return self.vocabulary.merged(data)
        certain = len(self.held) - self.vocabulary.lookahead
        out, end = [], 0
        if certain > 0:
            for i in self.vocabulary.merged(self.held):
                if end + len(self.vocabulary.token_bytes[i]) > certain:
                    break
                out.append(i)
                end += len(self.vocabulary.token_bytes[i])
        self.held = self.held[end:]
        return out


class Remembered(dict):
    """The results of ``function`` for short texts; all are forgotten when there is no more room."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, text: str) -> bytes:
        result = self.function(text)
        if len(text) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = result
        return result


class Encoder:
    """Ids of texts.

    With ``special`` the strings of special tokens become their ids; without it they are plain text.
    """

    def __init__(self, vocabulary: Vocabulary, special: bool = True):
        self.vocabulary, self.window = vocabulary, max(64, vocabulary.lookahead)
        self.special = vocabulary.special if special else {}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        #: Whether no cut of ``CUTS`` can fall into a special token.
        self.whole_marks = not regex.search(r"[^\w|<>\[\]]", "".join(self.special))
        self.parts = Remembered(self.part)

    def part(self, part: str) -> bytes:
        """The ids of what the tokenizer never merges with its neighbours, such as a word."""
        data, ids = part.encode(), array("I")
        if len(data) <= self.window:
            return array("I", self.vocabulary.merged(data)).tobytes()
        transducer = Transducer(self.vocabulary)
        for at in range(0, len(data), self.window):
            ids.extend(transducer.feed(data[at:at + self.window], at + self.window >= len(data)))
        return ids.tobytes()

    def stretches(self, text: str) -> Iterator[bytes]:
        """The ids of plain text, some thousand characters at a time."""
        start = 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + STRETCH) if len(text) - start > STRETCH else None
            end = cut.end() if cut else len(text)
            yield b"".join(map(self.parts.__getitem__, BYTE_LEVEL_SPLIT.findall(text[start:end])))
            start = end

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``."""
        if not text:
            return b""
        if self.marks is None or not self.marks.search(text):
            return b"".join(self.stretches(text))
        return b"".join(self.special[piece].to_bytes(4, "little") if i % 2 else b"".join(self.stretches(piece))
                        for i, piece in enumerate(self.marks.split(text)))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of texts. New words are merged together, which is quicker than one by one."""
        if len(self.parts) >= REMEMBERED // 2:
            self.parts.clear()
        found, words = [*map(self.parts.get, pieces)], defaultdict(list)
        for place, (piece, ids) in enumerate(zip(pieces, found)):
            if ids is None:
                data = piece.encode()
                if len(data) <= SHORT and piece.removeprefix(" ").isalpha():
                    words[len(data)].append((place, data))
                else:
                    found[place] = self.encode(piece)
        for same_size in words.values():
            places, parts = zip(*same_size)
            for i, ids in self.vocabulary.merged_together(parts):
                self.parts[pieces[places[i]]] = found[places[i]] = ids
        return found

    def encode_together(self, texts: pa.Array) -> pa.Array:
        """All ids of each text. Pieces that occur more than once are encoded once."""
        texts = texts.fill_null("")
        if (not self.whole_marks or pc.any(pc.match_substring(texts, "\0")).as_py()
                or pc.max(pc.utf8_length(texts)).as_py() > TOGETHER):
            return pa.array(map(self.encode, texts.to_pylist()), pa.binary())
        cut = pc.replace_substring(texts, " ", "\0 ")
        for pattern, kept in CUTS:
            cut = pc.replace_substring_regex(cut, pattern, kept)
        cut = pc.split_pattern(cut, "\0")
        coded = cut.flatten().dictionary_encode()
        ids = pa.array(self.encode_pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int32)[cut.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """All ids of each text, some million characters at a time."""
        group = np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        return pa.concat_arrays([pa.array([], pa.binary()), *(
            self.encode_together(texts[start:end]) for start, end in zip(starts, [*starts[1:], len(texts)]))])


class TextDecoder:
    """Turns ids into text as they come; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, vocabulary: Vocabulary):
        self.token_bytes = vocabulary.token_bytes
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        """The characters completed by ``ids``."""
        return self.machine.decode(b"".join(map(self.token_bytes.__getitem__, ids)), last)


@functools.lru_cache(maxsize=4)
def encoder(definition: str, special: bool = True) -> Encoder:
    """One encoder per worker process, so that later tasks find its parts."""
    return Encoder(Vocabulary(definition), special)


def read_definition(tokenizer_file: str) -> str:
    """The JSON definition of a tokenizer, checked to be one this module can follow."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder(definition)
    return definition


def encode(text: Column, tokenizer_file: str) -> Column:
    """The ids of each text, as the ``tokenizers`` library gives them without added special tokens."""
    definition = read_definition(tokenizer_file)

    def run(texts: pa.Array) -> pa.Array:
        return encoder(definition).encode_all(texts)

    return F.arrow_udf(run, "binary")(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of each row of ids, special tokens included."""
    definition = read_definition(tokenizer_file)

    def text_of(packed: bytes | None) -> str | None:
        if packed is None:
            return None
        decoder, numbers = TextDecoder(encoder(definition).vocabulary), np.frombuffer(packed, "<u4")
        pieces = [decoder.feed(numbers[at:at + STRETCH].tolist()) for at in range(0, len(numbers), STRETCH)]
        return "".join([*pieces, decoder.feed([], last=True)])

    def run(rows: pa.Array) -> pa.Array:
        return pa.array(map(text_of, rows.to_pylist()), pa.string())

    return F.arrow_udf(run, "string")(ids)
