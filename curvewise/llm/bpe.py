"""Byte-pair encoding of whole texts, and decoding, with the results of the ``tokenizers`` library.

Merging pairs in a long unsplit text is slow, and a long text should not be left to one task. Long texts are cut
in pieces that are encoded in parallel, and the pieces are put together two by two, as a tree. Around each join a
window of both sides is encoded again, and grows until it agrees with a token of either side; whether two
neighbouring tokens are right depends on these two alone, so from there on the sides hold.

The definition is a tokenizer file of that library; the merging itself is done by ``tiktoken``, whose core gives
the same ids several times faster.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.staging import measured, text_key

#: Characters of a piece. Longer texts are cut.
PIECE_CHARS = 65_536
#: Bytes of encoded words that a Python worker remembers, and what each takes besides its letters.
REMEMBERED = 100_000_000
WORD_BYTES = 500


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file's text, to be sent to the executors. ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """Tokenizer files write bytes as letters: printable ones as themselves, the others from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteCodec:
    """Encodes and decodes single texts with a byte-level tokenizer."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, definition: str) -> None:
        found, letters = json.loads(definition), _byte_of_letter()
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in found["model"]["vocab"].items() if t not in special}
        self._core = tiktoken.Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = [b""] * (max(ranks.values()) + 1 + len(special))
        for token, i in chain(ranks.items(), ((t.encode(), i) for t, i in special.items())):
            self.token_bytes[i] = token
        self._guard = max([0, *(len(t.encode()) for t in special)])

    def encode(self, text: str) -> np.ndarray:
        return self._core.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def decode(self, ids: bytes) -> str:
        """The text that little-endian unsigned 32-bit ids stand for, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray, tokens: int = 32) -> np.ndarray:
        """The encoding of two texts in a row, from the encodings of either."""
        if not len(left) or not len(right):
            return np.concatenate([left, right])
        held = self.token_bytes
        starts_char = lambda i: held[i][0] & 0xC0 != 0x80
        text = lambda ids: b"".join(held[i] for i in ids).decode("utf-8")
        while True:
            low, high = max(len(left) - tokens, 0), min(tokens, len(right))
            while low and not starts_char(left[low]):
                low -= 1
            while high < len(right) and not (starts_char(right[high]) and not text(right[_char(held, right, high) : high])[-1:].isspace()):
                high += 1
            before, after = left[low:], right[:high]
            ends = np.cumsum([len(held[i]) for i in chain(before, after)])
            cut = int(ends[len(before) - 1])
            # White space is split by what follows it, so what ends a side says nothing about the whole.
            firm = b"".join(held[i] for i in before)[: max(cut - self._guard, 0)]
            settled = len(firm.decode("utf-8", "ignore").rstrip().encode())
            window = self.encode(text(chain(before, after)))
            own = np.cumsum([len(held[i]) for i in window])
            place = {(int(end), int(i)): n for n, (end, i) in enumerate(zip(own, window))}
            first = second = None
            for n in range(len(before) - 1, -1, -1):
                if ends[n] <= settled and (at := place.get((int(ends[n]), int(before[n])))) is not None:
                    first = (low + n, at)
                    break
            for n in range(len(after)):
                end = int(ends[len(before) + n])
                if end - len(held[after[n]]) >= cut + self._guard and (at := place.get((end, int(after[n])))) is not None:
                    second = (n, at)
                    break
            if first is None and not low:
                first = (-1, -1)
            if second is None and high == len(right):
                second = (len(right), len(window))
            if first and second:
                return np.concatenate([left[: first[0] + 1], window[first[1] + 1 : second[1]], right[second[0] :]])
            tokens *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Joins neighbours, then the results, up to the whole text."""
        while len(pieces) > 1:
            pieces = [self.join(*pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
        return pieces[0]


def _char(held: list[bytes], ids: np.ndarray, end: int) -> int:
    """The token before ``end`` at which a character begins."""
    end -= 1
    while end and held[ids[end]][0] & 0xC0 == 0x80:
        end -= 1
    return end


@lru_cache(maxsize=2)
def codec(definition: str) -> ByteCodec:
    """One codec for each tokenizer in a Python worker."""
    return ByteCodec(definition)


class WordEndCodec:
    """Encodes texts with a tokenizer that lowers case, drops white space and marks the ends of words.

    Every word gets a space after it, which stands for the mark in the tokens.
    """

    _APART = r"'s|'t|'re|'ve|'m|'ll|'d|\d|(?:[^\w\s]|[_\x1c-\x1f])+"
    _MARKS = re.compile(_APART)
    #: The same for Latin-1 text without apostrophes, in a form that is searched fast.
    _RUNS = re.compile("[" + "".join(re.escape(chr(c)) for c in range(256) if not chr(c).isalnum() and not chr(c).isspace()) + "]+")
    _DIGITS = re.compile("[0-9]")
    _WORDS = re.compile(_APART + r"|[^\W\d_]+")
    #: What ``re`` and the tokenizer's pattern class differently: numbers that aren't decimal digits.
    _NUMBERS = frozenset(chr(c) for c in range(0x80, 0x20000) if unicodedata.category(chr(c)) in ("Nl", "No"))
    _RARE = re.compile("[\x0b-\x1f\x85\xa0²³¹¼-¾]")

    def __init__(self, definition: str) -> None:
        found, letters = json.loads(definition), _byte_of_letter()
        self._special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        vocab = {t: i for t, i in found["model"]["vocab"].items() if t not in self._special}
        key = lambda t: bytes(letters[c] for c in t.removesuffix("</w>")) + b" " * t.endswith("</w>")
        # The first merge of every word joins its last letter and the space, so these come before all others.
        order = sorted(vocab, key=lambda t: (len(key(t)) > 1, len(t.removesuffix("</w>")) > 1, vocab[t]))
        ranks = {key(t): n for n, t in enumerate(order)}
        ranks.setdefault(b" ", len(ranks))
        self._ids = np.array([vocab[t] for t in order] + [0], "<u4")
        self.digits = max([*vocab.values(), *self._special.values()]).bit_length()
        self._last = np.array([t.endswith("</w>") for t in order] + [False])
        self._known: dict[str, bytes] = {"": b""}
        self._size = 0
        self._core = tiktoken.Encoding("word-ends", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text and len(parts := self._split.split(text)) > 1:
            return np.concatenate([np.array([self._special[p]], "<u4") if i % 2 else self.encode(p) for i, p in enumerate(parts)])
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        try:  # most texts: only marks need spaces around them
            if self._RARE.search(text.encode("latin-1").decode("latin-1")):
                raise ValueError
            words = text.replace("\n", " ").replace("\t", " ") + " "
            if "'" in text:
                words = self._MARKS.sub(r" \g<0> ", words)
            else:
                words = self._DIGITS.sub(r" \g<0> ", self._RUNS.sub(r" \g<0> ", words))
        except ValueError:
            for number in self._NUMBERS.intersection(text):
                text = text.replace(number, f" {number} ")
            words = " ".join(w for part in text.split(" ") for w in ([part] if part in self._NUMBERS else self._WORDS.findall(part))) + " "
        words = words.split(" ")
        known = self._known
        if new := set(words).difference(known):
            ids = self._core.encode_to_numpy(" ".join(new) + " ", disallowed_special=())
            ends = (np.flatnonzero(self._last[ids]) + 1) * 4
            data, new = self._ids[ids].tobytes(), [w for w in new if w]
            known.update({w: data[a:b] for w, a, b in zip(new, [0, *ends.tolist()], ends.tolist())}, **{"": b""})
            self._size += sum(map(_word_bytes, new))
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")
        if self._size > REMEMBERED:
            self._forget()
        return ids

    def _forget(self) -> None:
        """Keeps the half of the words that were met first, which are the commonest."""
        self._size, known = 0, {"": b""}
        for word, ids in self._known.items():
            self._size += _word_bytes(word)
            if self._size > REMEMBERED // 2:
                break
            known[word] = ids
        self._known = known


def _word_bytes(word: str) -> int:
    return WORD_BYTES + 5 * len(word)


@lru_cache(maxsize=2)
def word_end_codec(definition: str) -> WordEndCodec:
    return WordEndCodec(definition)


def encode_documents(docs: DataFrame, definition: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole ``text`` as little-endian unsigned 32-bit integers.

    NULL counts as the empty text, which has no ids. ``token_ids`` replaces a column of that name. Copies of a
    long text are encoded once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        one = codec(sent.value)
        return pd.Series([one.encode(t or "").tobytes() for t in texts], dtype=object)

    long = F.coalesce(F.length("text"), F.lit(0)) > piece_chars
    short = docs.where(~long).withColumn("token_ids", encoded("text"))
    key = text_key("text")
    texts = docs.where(long).select(key.alias("_key"), "text")

    def cut(batches):
        for batch in batches:
            for text_id, text in zip(batch["_key"].to_pylist(), batch["text"].to_pylist()):
                parts = [text[i : i + piece_chars] for i in range(0, len(text), piece_chars)]
                yield pa.RecordBatch.from_arrays([pa.array([text_id] * len(parts), pa.binary()), pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names=["_key", "piece", "text"])

    def joined(table: pa.Table) -> pa.Table:
        pieces = table.sort_by("piece")["ids"].to_pylist()
        ids = codec(sent.value).join_all([np.frombuffer(p, "<u4") for p in pieces])
        return pa.table({"_key": table["_key"][:1], "token_ids": pa.array([ids.tobytes()], pa.binary())})

    pieces = texts.mapInArrow(cut, "_key binary, piece int, text string").groupBy("_key", "piece").agg(F.first("text").alias("text"))
    ids = pieces.select("_key", "piece", encoded("text").alias("ids")).groupBy("_key").applyInArrow(joined, "_key binary, token_ids binary")
    whole = docs.where(long).drop("token_ids").join(measured(ids, "long-texts"), key == F.col("_key")).drop("_key")
    return short.unionByName(whole)


def decode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``decoded``: the text that ``token_ids`` stand for, special tokens included."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(sent.value).decode(i) if i is not None else None for i in ids], dtype=object)

    return docs.withColumn("decoded", decoded("token_ids"))
