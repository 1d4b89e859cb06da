"""Byte-pair encoding of whole texts by walking the words of a batch as a trie.

The encoding of a prefix is settled by its last token and by the encoding of what stands before
that token. So one token per trie node is enough, and words that share a prefix share its nodes.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, pack, unpack
from freightlens.llm.words import slices

WORD_END = "</w>"
# Words whose ids are kept between batches; beyond it, the memory of them starts anew.
KEPT_WORDS = 700_000
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or else the next one from U+0100 on."""
    spare = iter(range(256, 512))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def lowered(text: str) -> str:
    """Composed (NFC) and in lower case, letter by letter: no other sigma at a word's end."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def longest_by_ending(tokens: Iterable[str]) -> dict[str, int]:
    """The length of the longest token with each ending of three letters."""
    out: dict[str, int] = {}
    for token in tokens:
        if len(token) > 2:
            out[token[-3:]] = max(len(token), out.get(token[-3:], 0))
    return out


class WordBpe:
    """A lower-casing word-level BPE tokenizer, read from the text of its JSON file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        vocab: dict[str, int] = model["vocab"]
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, number in [*vocab.items(), *added.items()]:
            self.tokens[number] = token
        self.added = added
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.inner = {t: n for t, n in vocab.items() if not t.endswith(WORD_END)}
        self.final = {t.removesuffix(WORD_END): n for t, n in vocab.items() if t.endswith(WORD_END)}
        self.size = [len(t.removesuffix(WORD_END)) for t in self.tokens]
        self.inner_reach, self.final_reach = longest_by_ending(self.inner), longest_by_ending(self.final)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (vocab[x] for x in (pair if isinstance(pair, list) else pair.split(" ")))
            self.rank[left, right] = rank
            self.parts[vocab[self.tokens[left] + self.tokens[right]]] = (left, right, rank)
        self.apart = lru_cache(maxsize=1 << 18)(self._apart)
        self.known: dict[str, bytes] = {}

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one end of ``token`` while it is built, each with the rank that uses it up."""
        out, until = [(token, NEVER)], NEVER
        while token in self.parts:
            *both, until = self.parts[token]
            token = both[side]
            out.append((token, until))
        return out

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge over their border comes first."""
        for x, x_until in self._border(left, 1):
            for y, y_until in self._border(right, 0):
                rank = self.rank.get((x, y))
                # Of equal merges the leftmost goes first.
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _last(self, word: str, end: int, states: list[int], table: dict[str, int], reach: dict[str, int]) -> int:
        """The last token of ``word[:end]``, given the last tokens of all shorter prefixes."""
        find, apart = table.get, self.apart
        longest = reach.get(word[end - 3:end], 2) if end > 2 else end
        for start in range(end - longest if end > longest else 0, end):
            token = find(word[start:end])
            if token is not None and (not start or apart(states[start], token)):
                return token
        raise ValueError(f"the vocabulary can't spell {word[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of distinct words. Sorted, they are a trie in depth-first order; ``states`` is the path to the node."""
        spelled = sorted(("".join(map(self.letters.__getitem__, w.encode())), w) for w in words)
        out, states, path = {}, [-1], ""
        for word, original in spelled:
            shared = 0
            for a, b in zip(path, word[:-1]):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word)):
                states.append(self._last(word, end, states, self.inner, self.inner_reach))
            path = word[:-1]
            token, end, ids = self._last(word, len(word), states, self.final, self.final_reach), len(word), []
            while True:
                ids.append(token)
                end -= self.size[token]
                if not end:
                    break
                token = states[end]
            out[original] = ids[::-1]
        return out

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of whole texts (missing: none)."""
        split = []
        for text in texts:
            parts = [text or ""]
            if self.added_pattern and "<|" in parts[0]:
                parts = self.added_pattern.split(parts[0])  # every second part is an added token
            split.append([self.added[part] if n % 2 else self.pattern.findall(lowered(part)) for n, part in enumerate(parts)])
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        new = {word for parts in split for words in parts[::2] for word in words}.difference(self.known)
        for word, ids in self.encode_words(new).items():
            self.known[word] = np.array(ids, np.int32).tobytes()
        of = self.known.__getitem__
        raw = [b"".join(np.int32(part).tobytes() if n % 2 else b"".join(map(of, part)) for n, part in enumerate(parts)) for parts in split]
        offsets = np.cumsum([0, *map(len, raw)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(raw), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The token strings of each row, joined by blanks: this kind of tokenizer has no other decoder."""
        return joined(ids, pa.array(self.tokens))


def joined(ids: pa.ListArray, names: pa.Array) -> pa.Array:
    """For each list of ids, their names joined by one blank."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.cast(pa.large_string()).take(ids.values)), pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=2)
def load(spec: str) -> WordBpe:
    """One tokenizer for all tasks of a Python worker."""
    return WordBpe(spec)


def encoded(spec: str):
    """Replace ``text`` by its ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            for part in slices(batch):
                rest = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in rest), bpe.encode(part.column("text").to_pylist())], [*rest, "ids"])

    return run


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer's JSON text; tasks get the text, not the path, so that only this process needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with the token ``ids`` of every whole text, without special tokens around it.

    ``path`` names the tokenizer's JSON file. A missing or blank text has no ids; the strings of
    special tokens inside a text become those tokens. Every row is encoded on its own, also those that share an id.
    """
    rows = pack(docs, "doc_id", "text").withColumn("copy", F.col("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    out = rows.mapInArrow(encoded(tokenizer_spec(path)), f"{schema}, ids array<int>").withColumnRenamed("copy", "text")
    return unpack(out, docs, "ids")


def _digests(spec: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.array([str(n) for n in range(len(load(spec).tokens))])
        sha = lambda texts: pa.array([hashlib.sha256(t).hexdigest() for t in texts.cast(pa.large_binary()).to_pylist()])
        for batch in encoded(spec)(batches):
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()), sha(joined(ids, numbers)), sha(load(spec).decode(ids))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return docs.mapInArrow(_digests(tokenizer_spec()), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
