"""Byte-pair encoding of whole texts as a transducer with bounded lookahead.

Byte-pair encoding joins the symbol pair of lowest rank first, wherever it stands, so
a token near the start of a word could depend on symbols far behind it. How far is
bounded by the merge list: a later symbol can only matter through a chain of merges of
ever lower rank. `Vocabulary` computes that bound once. `WordEncoder` reads words through
a window, gives out every token that no later symbol can change, and moves on behind it.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from tavola.llm.text_batch import chunks

VOCABULARY_FILE = "word_bpe_49k.json"
#: Memory for the words whose ids a process remembers, and what a word takes besides its
#: letters and ids. Bounds memory, not results.
REMEMBERED_BYTES = 64 << 20
WORD_BYTES = 110
END_OF_WORD = "</w>"
# Signs that Python takes for white space when it splits, but Unicode doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\s+")


#: Stands for letters that tokenizers don't know, as a sign that is no letter, number or space.
_SIGN = "¤"


@lru_cache(maxsize=1)
def _tables() -> tuple[re.Pattern[str], re.Pattern[str], dict[int, str]]:
    """How the letters of tokenizers differ from those of `regex` and of Python.

    Each keeps the tables of another Unicode version. Returns what only `regex` takes for a
    letter or number, and the capitals that Python can't turn into small letters, with these.
    """
    every = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if not "\ud800" <= c <= "\udfff")
    found = Split(Regex(r"[\p{L}\p{N}]+"), "removed", invert=True)
    newer = regex.findall(r"[\p{L}\p{N}]+", every)
    known = {c for run in newer for part, _ in found.pre_tokenize_str(run) for c in part}
    signs = [c for run in newer for c in run if c not in known]
    small = {ord(c): low for c in regex.findall(r"\p{Lu}", every)
             if (low := Lowercase().normalize_str(c)) != c == c.lower()}
    return _one_of(signs), _one_of([*map(chr, small)]), small


def _one_of(letters: list[str]) -> re.Pattern[str]:
    """Finds any of some letters, given in code-point order."""
    ranges: list[list[str]] = []
    for c in letters:
        if ranges and ord(c) == ord(ranges[-1][1]) + 1:
            ranges[-1][1] = c
        else:
            ranges.append([c, c])
    return re.compile("[" + "".join(f"{a}-{b}" for a, b in ranges) + "]" if ranges else "(?!)")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text. `path`: the file; default: in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level vocabulary with word ends."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + END_OF_WORD] for c in letters])
        self.words = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"))
        merges: dict[tuple[int, int], int] = {}
        for pair in spec["model"]["merges"]:
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            merges[ids[a], ids[b]] = ids[a + b]
        self.length, self.lookahead = self._bounds(merges)
        pairs = np.array([*merges], np.int64) @ np.array([len(self.tokens), 1])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.joined = np.array([*merges.values()])

    def split(self, word: str) -> list[str]:
        """The parts of a word that are encoded on their own."""
        if word.isascii():
            return self.words.findall(word)
        plain = _tables()[0].sub(_SIGN, word)
        return [word[m.start():m.end()] for m in self.words.finditer(plain)]

    def _bounds(self, merges: dict[tuple[int, int], int]) -> tuple[np.ndarray, int]:
        """Symbols in each token, and the symbols behind a token that can change it.

        `taken[t]`: how far behind t a merge of t with what follows can look, over the
        merges seen so far. `made[t]`: how far behind t's end its own making can look.
        Merges are seen by rank, so each looks only at those that come before it.
        """
        n = len(self.tokens)
        length, taken, made = [1] * n, [0] * n, [0] * n
        for (a, b), new in merges.items():
            behind = max(taken[b], made[b])
            length[new] = length[a] + length[b]
            made[new] = max(made[new], behind)
            taken[a] = max(taken[a], length[b] + behind)
        return np.array(length), max(*taken, *made)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; the number of merges where there is none."""
        pair = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], len(self.pairs))

    def join(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joins pairs within each word, the lowest rank and then the first pair first.

        `word` holds the ascending word number of each token. Each round joins one pair in
        every word that has one left. Returns the tokens in order, with their word numbers.
        """
        none, done = len(self.pairs), []
        ranks = np.full(len(tokens), none)
        ranks[:-1] = np.where(word[1:] == word[:-1], self.ranks(tokens[:-1], tokens[1:]), none)
        while len(tokens):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(word)])
            lowest = np.minimum.reduceat(ranks, first)
            lowest_here = np.repeat(lowest, sizes)
            going = lowest_here < none
            done.append((tokens[~going], word[~going]))
            at = np.flatnonzero(going & (ranks == lowest_here))
            at = at[np.r_[True, word[at][1:] != word[at][:-1]]] if len(at) else at
            tokens[at] = self.joined[ranks[at]]
            # The rank behind the second token is now the rank behind the new one, to be renewed.
            ranks[at] = ranks[at + 1] if len(at) else ranks[at]
            going[at + 1] = False
            moved = np.cumsum(going)[at] - 1
            tokens, word, ranks = tokens[going], word[going], ranks[going]
            inner = moved[(moved + 1 < len(word))]
            inner = inner[word[inner + 1] == word[inner]]
            ranks[moved] = none
            ranks[inner] = self.ranks(tokens[inner], tokens[inner + 1])
            inner = moved[moved > 0]
            inner = inner[word[inner - 1] == word[inner]]
            ranks[inner - 1] = self.ranks(tokens[inner - 1], tokens[inner])
        tokens, word = (np.concatenate(c) for c in zip(*done)) if done else (tokens, word)
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]


class WordEncoder:
    """Encodes many words side by side, each read through a window of fixed length.

    A token is given out once no symbol behind the window can change it; the next window
    starts behind it. So a word of any length needs the memory of one window.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.window = 2 * (vocabulary.lookahead + int(vocabulary.length.max()))

    def encode(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers. Words aren't empty."""
        v, data = self.v, np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        stop = np.flatnonzero(data == 10)
        start = np.r_[0, stop[:-1] + 1]
        symbols = v.inner[data]
        symbols[stop - 1] = v.final[data[stop - 1]]
        out = [b""] * len(words)
        reading = np.arange(len(words))
        while len(reading):
            end = np.minimum(start + self.window, stop)
            size = end - start
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            ids, word = v.join(symbols[np.repeat(start, size) + within],
                               np.repeat(np.arange(len(size)), size))
            # Where the word goes on, only tokens that end before the lookahead are certain.
            read = np.cumsum(v.length[ids])
            read -= np.repeat(np.r_[0, np.cumsum(size)[:-1]], np.bincount(word))
            certain = (end == stop)[word] | (read <= (size - v.lookahead)[word])
            ids, word, read = ids[certain].astype("<u4"), word[certain], read[certain]
            packed, cuts = ids.tobytes(), (4 * np.cumsum(np.bincount(word))).tolist()
            for i, a, b in zip(reading.tolist(), [0, *cuts], cuts):
                out[i] = out[i] + packed[a:b] if out[i] else packed[a:b]
            more = end < stop
            start = (start + read[np.array(cuts, np.int64) // 4 - 1])[more]
            reading, stop = reading[more], stop[more]
        return out


class TextEncoder:
    """Encodes texts, remembering the words that it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.words = WordEncoder(vocabulary)
        self._forget()
        self.special = re.compile(
            "(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")"
            if vocabulary.special else "(?!)()")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed. The strings of special tokens stand for these tokens."""
        words = [self._split(t) for t in texts]
        ids = [[*map(self.known.get, ws)] for ws in words]
        gaps = [[i for i, x in enumerate(xs) if x is None] for xs in ids]
        new = {ws[i] for ws, at in zip(words, gaps) for i in at}
        if new:
            learned = self._learn(new)
            for ws, xs, at in zip(words, ids, gaps):
                for i in at:
                    xs[i] = learned[ws[i]]
        return [b"".join(xs) for xs in ids]

    def _split(self, text: str) -> list[str]:
        """The normal form's stretches without white space, and special tokens behind a blank."""
        if any(s in text for s in self.v.special):
            return [w for part in self.special.split(text)
                    for w in ([f" {part}"] if part in self.v.special else self._split(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            _, capitals, small = _tables()
            if capitals.search(text):
                text = text.translate(small)
        text = text.lower()
        return _WHITE_SPACE.split(text) if _SEPARATORS.search(text) else text.split()

    def _forget(self) -> None:
        self.known = {"": b""} | {f" {s}": np.uint32(i).tobytes()
                                  for s, i in self.v.special.items()}
        self.size = 0

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encodes `words` and remembers them; the result also has what was known before."""
        if self.size > REMEMBERED_BYTES:
            self._forget()
        known = self.known
        split = {w: self.v.split(w) for w in words if not w.isalpha()}
        plain = {p for ps in split.values() for p in ps} | (words - split.keys())
        plain = [*plain.difference(known)]
        if plain:
            known.update(zip(plain, self.words.encode(plain)))
        known.update((w, b"".join([known[p] for p in ps])) for w, ps in split.items())
        self.size += sum(WORD_BYTES + 5 * len(w) for w in (*plain, *split))
        return known


class Decoder:
    """Turns ids into text as they come; bytes of an unfinished letter wait for the rest.

    `written`: the tokens as the vocabulary writes them, with a blank between two, as
    tokenizers give them where the vocabulary file names no decoder. Otherwise the text
    itself, with a blank after each word.
    """

    def __init__(self, vocabulary: Vocabulary, written: bool = True):
        byte = {c: b for b, c in enumerate(byte_letters())}
        self.written, self.started = written, False
        special = set(vocabulary.special)
        self.pieces = np.array([
            b" " + t.encode() if written else t.encode() if t in special else
            bytes(byte[c] for c in t.removesuffix(END_OF_WORD)) + b" " * t.endswith(END_OF_WORD)
            for t in vocabulary.tokens] + [b""], object)[:-1]
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        out = self.text.decode(b"".join(self.pieces[ids].tolist()))
        if self.written and out and not self.started:
            self.started, out = True, out[1:]
        return out

    def finish(self) -> str:
        """What is left at the end; the decoder then takes another text."""
        out, self.started = self.text.decode(b"", final=True), False
        self.text.reset()
        return out


_loaded: dict[str, TextEncoder] = {}


def text_encoder(vocabulary: str) -> TextEncoder:
    """This process's encoder for a vocabulary file's text; tasks share it with its words."""
    if vocabulary not in _loaded:
        _loaded.clear()
        _loaded[vocabulary] = TextEncoder(Vocabulary(vocabulary))
    return _loaded[vocabulary]


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None,
                      text: str = "text") -> DataFrame:
    """Adds `ids` (packed little-endian unsigned 32-bit integers) and `decoded` to every row.

    Whole texts are encoded without added special tokens; null counts as empty and gives
    no ids. `vocabulary` is a vocabulary file's text (see `read_vocabulary`). Columns named
    like the new ones are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    docs = docs.drop("ids", "decoded")
    at = docs.columns.index(text)

    def run(batches):
        encoder = text_encoder(vocabulary.value)
        decoder = Decoder(encoder.v)
        for record in batches:
            done = 0
            for part in chunks(record.column(at)):
                ids = encoder.encode([t or "" for t in part.to_pylist()])
                decoded = [decoder.feed(np.frombuffer(i, "<u4")) + decoder.finish() for i in ids]
                rows = record.slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=[*rows.schema.names, "ids", "decoded"])

    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(run, schema)
