"""Byte-level BPE encoding by prefix-sharing trie traversal, and decoding.

The BPE encoding of a text prefix is the encoding of a shorter prefix plus one last
token, and a token may follow another only when BPE would not merge across the seam.
So the last token of every prefix tells the whole encoding. The distinct words of a
batch form a trie; a depth-first walk finds the last token of each node once, and all
words below the node share it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faresight.llm.frames import map_batches
from faresight.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

#: The vocabulary's split of a text into words: contractions, letters, numbers, other marks, blanks.
WORDS = r"[ ]?[^\W\d_²³¹¼½¾]+|'(?:s|t|re|ve|m|ll|d)|[ ]?[\d²³¹¼½¾]+|[ ]?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"

#: Characters that Python's classes may put elsewhere than the vocabulary's split does: separators
#: that only Python calls blank, and scripts with characters that newer Unicode versions added.
UNSETTLED = "[\x1c-\x1f\u0558-\U0010ffff]"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Bpe:
    """Encodes and decodes with one vocabulary file of the ``tokenizers`` format."""

    def __init__(self, spec: str, most_words: int = 200_000):
        loaded = json.loads(spec)
        letters, model = byte_letters(), loaded["model"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.token = {as_bytes(t): i for t, i in model["vocab"].items()}
        self.text = {i: t for t, i in self.token.items()}
        #: The beginnings of tokens. The longest one that ends a text is its state; ``step`` leads on by one byte.
        self.starts = {t[:n]: 0 for t in self.token for n in range(1, len(t) + 1)} | {b"": 0}
        self.starts = {t: i for i, t in enumerate(self.starts)}
        self.state_text = list(self.starts)
        self.step: dict[int, tuple[int, int]] = {}
        #: The longest token that ends each token and is shorter.
        self.shorter = {i: self.ending(t[1:]) for t, i in self.token.items() if len(t) > 1}
        #: Each merge by its pair of ids, as (order, merged id), and each token's own last merge.
        self.merge: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, (left, right) in enumerate(model["merges"]):
            a, b = self.token[as_bytes(left)], self.token[as_bytes(right)]
            self.merge[a, b] = order
            self.parts.setdefault(self.token[as_bytes(left) + as_bytes(right)], (order, a, b))
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.text |= {i: t.encode() for t, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.reserved = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.words = re.compile(WORDS)
        self.unsettled = re.compile(UNSETTLED)
        self.splitter = Tokenizer.from_str(spec).pre_tokenizer
        self.size = {i: len(t) for i, t in self.text.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.text}
        self.seams: dict[int, bool] = {}
        #: Encoded words. They are forgotten when they pass ``most_words``, or as many long words' letters.
        self.known: dict[str, bytes] = {}
        self.letters, self.most_words = 0, most_words

    def split(self, text: str) -> list[str]:
        """The words of ``text``, in order; together they are the text."""
        if not self.unsettled.search(text):
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def ending(self, text: bytes) -> int:
        """The longest token that ends ``text``."""
        while text not in self.token:
            text = text[1:]
        return self.token[text]

    def lead_on(self, key: int) -> tuple[int, int]:
        """The state after one more byte (state * 256 + byte), and the longest token that ends there."""
        text = self.state_text[key >> 8] + bytes((key & 255,))
        while text not in self.starts:
            text = text[1:]
        self.step[key] = found = self.starts[text], self.ending(text)
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the seam between two tokens open when it encodes their texts together.

        Merges happen in order, and equal ones from left to right. Going back in time, the
        seam stays open unless the pieces that touched it at some moment form a pair that
        comes before the merge (``grown``) by which one of them grew on its own side.
        """
        grown, none = float("inf"), (-1, 0, 0)
        while True:
            order = self.merge.get((left, right))
            if order is not None and order < grown:
                return False
            a, b = self.parts.get(left, none), self.parts.get(right, none)
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                grown, left = a[0], a[2]
            else:
                grown, right = b[0] + 1, b[1]

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by a depth-first walk of their trie.

        In sorted order the words are the trie's paths in depth-first order: a word shares
        with the one before it the nodes of their common prefix. ``states`` and ``last`` hold
        state and last token of every node on the current path, so only nodes below the fork
        are computed.
        """
        step, shorter, seams, size = self.step, self.shorter, self.seams, self.size
        for cache in (seams, step):
            if len(cache) > 500_000:
                cache.clear()
        before, states, last = b"", [self.starts[b""]], [0]
        for raw, word in sorted((w.encode(), w) for w in words):
            fork = 0
            for x, y in zip(before, raw):
                if x != y:
                    break
                fork += 1
            del states[fork + 1 :], last[fork + 1 :]
            state = states[fork]
            for end in range(fork + 1, len(raw) + 1):
                key = state << 8 | raw[end - 1]
                state, found = step.get(key) or self.lead_on(key)
                while start := end - size[found]:
                    seam = last[start] << 32 | found
                    if (is_open := seams.get(seam)) is None:
                        is_open = seams[seam] = self.may_follow(last[start], found)
                    if is_open:
                        break
                    found = shorter[found]
                states.append(state)
                last.append(found)
            ids, end = [], len(raw)
            while end:
                ids.append(self.packed[found := last[end]])
                end -= size[found]
            self.known[word] = b"".join(ids[::-1])
            before = raw

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        split = []
        for text in texts:
            parts = self.reserved.split(text or "") if self.reserved else [text or ""]
            split.append([(p, None) if i % 2 else (p, self.split(p)) for i, p in enumerate(parts) if p])
        if len(self.known) > self.most_words or self.letters > 40 * self.most_words:
            self.known.clear()
            self.letters = 0
        new = set().union(*(words for parts in split for _, words in parts if words)) - self.known.keys()
        if new:
            self.learn(new)
            self.letters += sum(map(len, new))
        ids = lambda part, words: (
            self.special[part].to_bytes(4, "little") if words is None else b"".join(map(self.known.__getitem__, words)))
        return [b"".join(ids(*part) for part in parts) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids packed as by ``encode``; bytes that are no UTF-8 become replacement marks."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(name: str) -> Bpe:
    """The tokenizer of a file shipped to the executors, loaded once in each Python worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Bpe(f.read())


def ship_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """Send a vocabulary file to every executor; the default lies in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def in_pieces(texts: list[str | None], chars: int = 8_000_000):
    """Runs of texts of about ``chars`` characters, so that few words are held at a time."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_documents(documents: DataFrame, vocabulary: str, keep: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (packed, see ``Bpe.encode``) of every whole text, and the whole numbers in ``keep``.

    A null or empty text has no ids. Repeated rows are encoded one by one, in the given order.
    """
    kept = [keep] if keep else []

    def encode(batch: pa.RecordBatch) -> dict:
        bpe = load(vocabulary)
        ids = [x for run in in_pieces(batch.column("text").to_pylist()) for x in bpe.encode(run)]
        return {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())} | {c: batch.column(c) for c in kept}

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(c).cast("long") for c in kept)),
        encode, ", ".join(["doc_id long, ids binary", *(f"{c} long" for c in kept)]))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the text that the ids stand for as column ``decoded``."""

    def decode(batch: pa.RecordBatch) -> dict:
        bpe = load(vocabulary)
        texts = [bpe.decode(ids) for ids in batch.column("ids").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "decoded": pa.array(texts, pa.string())}

    return map_batches(encoded, decode, "doc_id long, ids binary, decoded string")


def round_trip_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, in one pass.

    A null text counts as empty; repeated rows are encoded one by one.
    """

    def digest(batch: pa.RecordBatch) -> dict:
        bpe, rows = load(vocabulary), []
        for run in in_pieces(batch.column("text").to_pylist()):
            for ids in bpe.encode(run):
                back = bpe.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()))
        return {"doc_id": batch.column("doc_id")} | dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows)))

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), digest,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document and return the digests of both."""
    return round_trip_digests(read_table(spark, sf_dir, "documents"), ship_vocabulary(spark))
